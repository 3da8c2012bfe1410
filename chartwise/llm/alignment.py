"""Alignment of two tokenizers over a corpus: which tokens of one stand for which of the other.

Both tokenizers cut every text in full. Where both end a token and go on with one that starts with
a space, the text falls into windows, mostly words. A window is named by its ids on both sides,
aligned once, and looked up from then on.

Two tokens are linked if they share bytes. How often a pair of ids is linked in the whole corpus
tells what an id of one vocabulary mostly stands for in the other.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from chartwise.llm.blocks import block_ids, packed, unpacked, values_by_code, with_values
from chartwise.llm.texts import bound_batches, texts
from chartwise.llm.tokens import Encoder, tokenizer_path
from chartwise.session import staged
from chartwise.sources.tables import read_table

# Stands between the ids of both sides in a window's name.
BETWEEN = -1
# A block of documents ends after this many distinct windows, or windows in all.
DISTINCT_WINDOWS = 200_000
WINDOWS = 4_000_000
# Characters that are encoded at once.
CHARS = 1_000_000

BLOCK = (
    "block bigint, doc_ids array<bigint>, n_a binary, n_b binary, n_groups binary, n_links binary, "
    "digests array<string>, n_windows binary, windows binary, window_links binary, links binary, "
    "pairs array<struct<code: int, a: int, b: int, n: bigint>>"
)
ALIGNED = (
    "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, "
    "count_sum bigint, groups_sha256 string"
)


class Side:
    """One tokenizer's ids with their bytes."""

    def __init__(self, pieces: list[bytes], end: str):
        self.pieces = pieces
        self.sizes = np.array([len(p) for p in pieces])
        # Every id as text, followed by another id of its group or by the ``end`` of this side.
        self.listed = np.array([f"{i}," for i in range(len(pieces))], object)
        self.closing = np.array([f"{i}{end}" for i in range(len(pieces))], object)
        self.spaced = np.array([p.startswith(b" ") for p in pieces])


@lru_cache(maxsize=1)
def tokenizers(path_a: str, path_b: str):
    """Both encoders and their sides; a worker loads them once."""
    a, b = Encoder(path_a), SentencePieceProcessor(model_file=path_b)
    ids = range(b.get_piece_size())
    pieces = [bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids]
    return a.merge, b.encode, Side(a.pieces, "|"), Side(pieces, ";")


class Windows:
    """Windows by their ids: each is aligned once and then known by its code."""

    def __init__(self, a: Side, b: Side):
        self.a, self.b = a, b
        self.codes: dict[bytes, int] = {}
        self.groups: list[str] = []
        self.n_groups, self.n_links, self.links = array("q"), array("q"), array("q")

    def find(self, names: list[bytes]) -> np.ndarray:
        new = list(set(names).difference(self.codes))
        if new:
            self.codes.update(zip(new, range(len(self.codes), len(self.codes) + len(new))))
            self.align(new)
        return np.fromiter(map(self.codes.__getitem__, names), np.int32, len(names))

    def align(self, names: list[bytes]) -> None:
        """Groups and links of new windows, laid end to end."""
        ids = np.frombuffer(b"".join(names), np.int32)
        ends = np.cumsum([len(name) // 4 for name in names])
        cuts = np.flatnonzero(ids == BETWEEN)
        place = np.arange(len(ids))
        of = np.searchsorted(ends, place, "right")
        ids_a, ids_b = ids[place < cuts[of]], ids[place > cuts[of]]
        ends_a, ends_b = np.cumsum(self.a.sizes[ids_a]), np.cumsum(self.b.sizes[ids_b])
        windows = ends_a[np.cumsum(np.bincount(of[place < cuts[of]])) - 1]

        # Between two neighbouring ends lies one stretch of bytes, which links the tokens around it.
        stretches = np.union1d(ends_a, ends_b)
        link = ids_a[np.searchsorted(ends_a, stretches)].astype(np.int64) << 32 | ids_b[np.searchsorted(ends_b, stretches)]
        self.links.frombytes(link.tobytes())
        self.n_links.frombytes(np.diff(np.searchsorted(stretches, windows, "right"), prepend=0).tobytes())
        shared = np.intersect1d(ends_a, ends_b, assume_unique=True)
        self.n_groups.frombytes(np.diff(np.searchsorted(shared, windows, "right"), prepend=0).tobytes())

        # Ids as text, group by group: those of a, then those of b.
        last_a, last_b = np.searchsorted(ends_a, shared) + 1, np.searchsorted(ends_b, shared) + 1
        count_a, count_b = np.diff(last_a, prepend=0), np.diff(last_b, prepend=0)
        written = np.empty(len(ids_a) + len(ids_b), object)
        close_a, close_b = (np.zeros(len(x), bool) for x in (ids_a, ids_b))
        close_a[last_a - 1] = close_b[last_b - 1] = True
        written[np.arange(len(ids_a)) + np.repeat(last_b - count_b, count_a)] = np.where(
            close_a, self.a.closing[ids_a], self.a.listed[ids_a])
        written[np.arange(len(ids_b)) + np.repeat(last_a, count_b)] = np.where(
            close_b, self.b.closing[ids_b], self.b.listed[ids_b])
        parts = written.tolist()
        bounds = (ends - np.arange(1, len(ends) + 1)).tolist()
        self.groups += ["".join(parts[i:j]) for i, j in zip([0, *bounds], bounds)]


def window_names(ids_a: np.ndarray, ids_b: np.ndarray, a: Side, b: Side) -> tuple[list[bytes], np.ndarray]:
    """The ids of every window of texts laid end to end, and the byte at which each begins."""
    starts_a, starts_b = (np.cumsum(s) - s for s in (a.sizes[ids_a], b.sizes[ids_b]))
    anchors = np.intersect1d(starts_a[a.spaced[ids_a]], starts_b[b.spaced[ids_b]], assume_unique=True)
    first_a = np.append(np.searchsorted(starts_a, anchors), len(ids_a))
    first_b = np.append(np.searchsorted(starts_b, anchors), len(ids_b))
    number = np.arange(len(anchors))
    names = np.full(len(ids_a) + len(ids_b) + len(anchors), BETWEEN, np.int32)
    names[np.arange(len(ids_a)) + np.repeat(number + first_b[:-1], np.diff(first_a))] = ids_a
    names[np.arange(len(ids_b)) + np.repeat(number + 1 + first_a[1:], np.diff(first_b))] = ids_b
    raw, cuts = names.tobytes(), (4 * (first_a + first_b + np.arange(len(first_a)))).tolist()
    return [raw[i:j] for i, j in zip(cuts, cuts[1:])], anchors


class Block:
    """Documents that share their distinct windows."""

    def __init__(self, a: Side, b: Side):
        self.a, self.b, self.windows = a, b, Windows(a, b)
        self.rows: list[tuple] = []
        self.codes: list[np.ndarray] = []
        self.held = 0

    def add(self, doc_ids: list[int | None], encoded: list[tuple[list[int], list[int], int]]) -> None:
        """Align documents, given their ids on both sides and their size in bytes."""
        lists_a, lists_b, sizes = zip(*encoded)
        ids_a, ids_b = (np.fromiter(chain.from_iterable(x), np.int64) for x in (lists_a, lists_b))
        names, begins = window_names(ids_a, ids_b, self.a, self.b)
        codes = self.windows.find(names)
        cuts = np.searchsorted(begins, np.append(0, np.cumsum(sizes))).tolist()
        groups, listed = self.windows.groups, codes.tolist()
        for doc_id, a, b, i, j in zip(doc_ids, lists_a, lists_b, cuts, cuts[1:]):
            text = "".join(map(groups.__getitem__, listed[i:j]))[:-1]
            self.rows.append((doc_id, len(a), len(b), j - i, hashlib.sha256(text.encode()).hexdigest() if a else ""))
        self.codes.append(codes)
        self.held += len(codes)

    def batch(self, number: int) -> pa.RecordBatch:
        """The block as a row of ``BLOCK``, with its distinct pairs of ids and how often each is linked."""
        doc_ids, n_a, n_b, n_windows, digests = zip(*self.rows)
        codes = np.concatenate(self.codes)
        n_links = np.frombuffer(self.windows.n_links, np.int64)
        n_groups = np.frombuffer(self.windows.n_groups, np.int64)
        pairs, links = np.unique(np.frombuffer(self.windows.links, np.int64), return_inverse=True)
        times = np.repeat(np.bincount(codes, minlength=len(n_links)), n_links)
        n = np.bincount(links, times, len(pairs)).astype(np.int64)
        listed = pa.StructArray.from_arrays(
            [pa.array(x) for x in (np.arange(len(pairs), dtype=np.int32), (pairs >> 32).astype(np.int32), pairs.astype(np.int32), n)],
            ["code", "a", "b", "n"])
        values = {
            "block": number, "doc_ids": doc_ids, "n_a": n_a, "n_b": n_b,
            "n_groups": document_sums(n_windows, codes, n_groups), "n_links": document_sums(n_windows, codes, n_links),
            "digests": digests, "n_windows": n_windows, "windows": codes, "window_links": n_links, "links": links.astype(np.int32),
        }
        binary = {x.split()[0] for x in BLOCK.split(", ") if x.endswith(" binary")}
        columns = [pa.array([packed(np.asarray(v)) if k in binary else v]) for k, v in values.items()]
        offsets = pa.array([0, len(pairs)], pa.int32())
        return pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(offsets, listed)], [*values, "pairs"])


def document_sums(n_windows: tuple[int, ...], codes: np.ndarray, value: np.ndarray) -> np.ndarray:
    """The sum of the windows' values for every document."""
    sums = np.append(0, np.cumsum(value[codes]))
    ends = np.cumsum(n_windows)
    return sums[ends] - sums[ends - n_windows]


def aligned_blocks(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """All documents, encoded and aligned, in rows of ``BLOCK``."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_a, encode_b, a, b = tokenizers(path_a, path_b)
        numbers, block = block_ids(), Block(a, b)

        def encoded(text: str) -> tuple[list[int], list[int], int]:
            """Ids on both sides and bytes; a byte-level tokenizer changes no text, the other may."""
            raw, ids = (" " + text).encode(), encode_b(text)
            if not text or b"".join(map(b.pieces.__getitem__, ids)) != raw:
                return [], [], 0
            return encode_a(" " + text), ids, len(raw)

        for batch in batches:
            doc_ids, found, chars = [], [], 0
            for doc_id, text in zip(batch["doc_id"].to_pylist(), texts(batch["text"])):
                doc_ids.append(doc_id)
                found.append(encoded(text))
                chars += len(text)
                if chars >= CHARS:
                    block.add(doc_ids, found)
                    doc_ids, found, chars = [], [], 0
            if doc_ids:
                block.add(doc_ids, found)
            if len(block.windows.codes) >= DISTINCT_WINDOWS or block.held >= WINDOWS:
                yield block.batch(next(numbers))
                block = Block(a, b)
        if block.rows:
            yield block.batch(next(numbers))

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(align, BLOCK)


def linked_ids(blocks: DataFrame) -> DataFrame:
    """``a``, ``b``, ``n`` and ``best``: how often two ids are linked, and whether no other ``a`` is more often linked to ``b``."""
    counted = blocks.select(F.inline("pairs")).groupBy("a", "b").agg(F.sum("n").alias("n"))
    most = counted.groupBy("b").agg(F.max("n").alias("most"))
    return counted.join(most, "b").select("a", "b", "n", (F.col("n") == F.col("most")).cast("long").alias("best"))


def align_documents(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """How the tokens of a byte-level tokenizer file (a) and a sentence-piece model (b) match, per row of ``docs``.

    ``n_a`` and ``n_b`` count the document's tokens, ``n_groups`` the stretches between places where
    both sides end a token, and ``n_links`` the pairs of tokens that share bytes. ``count_sum`` adds up
    how often each link's pair of ids is linked in all of ``docs``; ``n_best`` counts the links whose b
    is linked to no other id more often. ``groups_sha256`` is the digest of the groups' ids.

    The texts are encoded behind a space, special tokens as plain text. Null and empty texts, and those
    that either tokenizer changes, have no tokens: all counts are 0 and the digest is empty. Repeated
    rows count as documents of their own. Needs ``doc_id`` and ``text``; other columns are ignored.
    Every executor must be able to read both files.
    """
    bound_batches(docs.sparkSession)
    blocks = staged(aligned_blocks(docs, path_a, path_b), "aligned")
    pairs = staged(linked_ids(blocks), "linked-ids")

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {c: batch[c][i] for c in batch.schema.names}
                n_a, n_b, n_groups, n_links, n_windows, window_links = (
                    unpacked(row[c].as_py(), "i8") for c in ("n_a", "n_b", "n_groups", "n_links", "n_windows", "window_links"))
                codes, links = (unpacked(row[c].as_py(), "i4") for c in ("windows", "links"))
                owner = np.repeat(np.arange(len(window_links)), window_links)
                found = []
                for value in ("best", "n"):
                    of_links = np.append(0, np.cumsum(values_by_code(row["entries"], links.max(initial=-1) + 1, value)[links]))
                    ends = np.cumsum(window_links)
                    found.append(document_sums(n_windows, codes, of_links[ends] - of_links[ends - window_links]))
                columns = [row["doc_ids"].values, *map(pa.array, (n_a, n_b, n_groups, n_links, *found)), row["digests"].values]
                yield pa.RecordBatch.from_arrays(columns, [x.split()[0] for x in ALIGNED.split(", ")])

    entries = blocks.select("block", F.inline("pairs")).drop("n").join(pairs, ["a", "b"])
    return with_values(blocks.drop("pairs"), entries, "n", "best").mapInArrow(sums, ALIGNED)


def token_alignment(spark: SparkSession, root: str) -> DataFrame:
    """All documents with the 50k byte-level vocabulary against the 32k sentence-piece model."""
    return align_documents(read_table(spark, root, "documents"), tokenizer_path(), tokenizer_path("piece_bpe_32k.model"))
