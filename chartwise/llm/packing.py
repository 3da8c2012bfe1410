"""Packing of documents into token windows, each filled with lexical neighbours.

Documents that share rare tokens are dealt to the same part of the corpus, which is indexed in
shards of a fixed number of documents. In a shard, every window starts with a seed document; a
BM25 inverted index returns its unused neighbours, best first, and they fill the window. The last
one is cut to fit and its rest stays available, so windows have next to no padding.

Token statistics (document frequencies, mean length) cover the whole corpus. Texts are encoded
once: what travels are token counts and running checksums, from which the checksum of any piece
follows.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.llm.texts import bound_batches, texts
from chartwise.llm.tokens import plain_encoder, tokenizer_path
from chartwise.session import staged
from chartwise.sources.tables import read_table

WINDOW = 2048
END_ID = 1
# Documents may be cut at every multiple of this many tokens; it divides the window.
GRID = 32
SHARD_ROWS = 4096
QUERY_TERMS = 12
K1, B = 1.2, 0.75

PIECES = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"


def tokenised(docs: DataFrame, path: str) -> DataFrame:
    """Per row of ``docs``: token count, running CRC-32 at every grid point, distinct tokens, counts."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_whole = plain_encoder(path).encode_whole
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            sizes, sums, terms, counts = [], [], [], []
            for text in texts(batch["text"]):
                block = encode_whole(text) + end
                sizes.append(len(block) // 4)
                crc, running = 0, [0]
                for at in range(0, len(block), 4 * GRID):
                    crc = zlib.crc32(block[at:at + 4 * GRID], crc)
                    running.append(crc)
                sums.append(np.array(running, "<u4").tobytes())
                ids, times = np.unique(np.frombuffer(block, "<u4"), return_counts=True)
                terms.append(ids.astype("<u4").tobytes())
                counts.append(times.astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), *(pa.array(x, pa.binary()) for x in (sums, terms, counts))],
                ["doc_id", "n_tokens", "sums", "terms", "counts"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(encode, "doc_id bigint, n_tokens bigint, sums binary, terms binary, counts binary")


def rarity(rows: DataFrame) -> tuple[np.ndarray, float]:
    """BM25's inverse document frequency of every token id, and the mean document length."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(1, np.int64)
        for batch in batches:
            more = np.bincount(np.frombuffer(b"".join(batch["terms"].to_pylist()), "<u4"))
            found = np.pad(found, (0, max(0, len(more) - len(found))))
            found[:len(more)] += more
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], ["term", "n"])

    table = rows.select("terms").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    total, mean = rows.agg(F.count("*"), F.avg("n_tokens")).first()
    frequency = np.zeros(int(table["term"].max()) + 1 if len(table) else 1)
    frequency[table["term"].to_numpy(int)] = table["n"]
    return np.log1p((total - frequency + 0.5) / (frequency + 0.5)), mean or 1.0


def spread(term: np.ndarray) -> np.ndarray:
    """A fixed pseudo-random number in (0, 1) for every token id."""
    mixed = (term.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed ^ (mixed >> np.uint64(29))) >> np.uint64(11)).astype(float) / 2**53 + 1e-12


def with_topic(rows: DataFrame, idf: np.ndarray) -> DataFrame:
    """``rows`` with a token drawn by rarity, the same for documents whose rare tokens agree."""

    @F.arrow_udf("bigint")
    def topic(column: pa.Array) -> pa.Array:
        drawn = []
        for terms in column.to_pylist():
            ids = np.frombuffer(terms, "<u4")
            drawn.append(int(ids[np.argmin(-np.log(spread(ids)) / idf[ids] ** 2)]))
        return pa.array(drawn, pa.int64())

    return rows.withColumn("topic", topic("terms"))


class Index:
    """BM25 inverted index over the documents of one shard."""

    def __init__(self, rows: list[dict], idf: np.ndarray, mean: float):
        terms = [np.frombuffer(r["terms"], "<u4") for r in rows]
        sizes = np.array([len(t) for t in terms])
        self.ends = np.cumsum(sizes)
        self.terms = np.concatenate(terms)
        docs = np.repeat(np.arange(len(rows)), sizes)
        times = np.frombuffer(b"".join(r["counts"] for r in rows), "<u4").astype(float)
        length = np.repeat([r["n_tokens"] for r in rows], sizes)
        self.weights = idf[self.terms] * times * (K1 + 1) / (times + K1 * (1 - B + B * length / mean))
        order = np.argsort(self.terms, kind="stable")
        self.docs, self.scores, self.sorted = docs[order], self.weights[order], self.terms[order]

    def neighbours(self, seed: int, unused: np.ndarray, skipped: int = 0) -> list[int]:
        """Unused documents that share the seed's heaviest terms behind ``skipped`` ones, best first."""
        own = slice(self.ends[seed - 1] if seed else 0, self.ends[seed])
        heavy = self.terms[own][np.argsort(-self.weights[own], kind="stable")[skipped:skipped + QUERY_TERMS]]
        spans = zip(np.searchsorted(self.sorted, heavy), np.searchsorted(self.sorted, heavy, "right"))
        postings = np.concatenate([np.arange(a, b) for a, b in spans])
        score = np.bincount(self.docs[postings], self.scores[postings], len(unused)) * unused
        return np.argsort(-score, kind="stable")[:np.count_nonzero(score > 0)].tolist()


def pack(rows: list[dict], idf: np.ndarray, mean: float) -> Iterator[list[tuple[int, int, int]]]:
    """Windows of (row, start, length) that hold every token of ``rows`` once."""
    starts = [0] * len(rows)
    for i, row in enumerate(rows):
        while row["n_tokens"] - starts[i] >= WINDOW:
            yield [(i, starts[i], WINDOW)]
            starts[i] += WINDOW
    left = np.array([r["n_tokens"] for r in rows]) - starts
    index, unused, first = Index(rows, idf, mean), left > 0, 0
    cut = None
    while unused.any():
        while not unused[first]:
            first += 1
        seed = first if cut is None else cut
        cut, window, room = None, [], WINDOW

        def place(i: int) -> bool:
            """Put row ``i`` in the window, cut to the grid if need be; False once it is full."""
            nonlocal cut, room
            take = int(left[i]) if left[i] <= room else room // GRID * GRID
            if take:
                window.append((i, starts[i], take))
                starts[i] += take
                left[i] -= take
                room -= take
                unused[i] = left[i] > 0
                cut = i if unused[i] else None
            return take > 0 and room >= GRID and not unused[i]

        more = place(seed)
        skipped, n_terms = 0, len(rows[seed]["terms"]) // 4
        while more and skipped < n_terms and unused.any():  # lighter terms once the heavier lead to no more
            for i in index.neighbours(seed, unused, skipped):
                if not (more := place(i)):
                    break
            skipped += QUERY_TERMS
        at = first
        while more and at < len(rows):  # no neighbours are left: go on in the shard's order
            if unused[at]:
                more = place(at)
            at += 1
        yield window


def pack_documents(docs: DataFrame, path: str) -> DataFrame:
    """Where every token of ``docs`` goes: one row per piece of a document.

    ``doc_id``, ``start`` and ``length`` name the piece, ``ids_crc32`` is the CRC-32 of its ids as
    little-endian 32-bit integers, ``doc_tokens`` counts the document's ids with its end id.
    ``sequence_id`` and ``offset`` say where it lies. Null and empty texts hold the end id alone.
    Repeated rows are packed one by one. Needs ``doc_id`` and ``text``; other columns are ignored.
    """
    bound_batches(docs.sparkSession)
    rows = staged(tokenised(docs, path), "tokenised")
    shared = docs.sparkSession.sparkContext.broadcast(rarity(rows))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        idf, mean = shared.value
        stream = (row for batch in batches for row in batch.to_pylist())
        sequence = TaskContext.get().partitionId() << 40
        while shard := list(islice(stream, SHARD_ROWS)):
            sums = [np.frombuffer(r["sums"], "<u4") for r in shard]
            pieces = []
            for window in pack(shard, idf, mean):
                offset = 0
                for i, start, length in window:
                    before, after = int(sums[i][start // GRID]), int(sums[i][-(-(start + length) // GRID)])
                    zeros = bytes(4 * length)  # moves the checksum of what lies before out of the running one
                    crc = after ^ zlib.crc32(zeros, before) ^ zlib.crc32(zeros)
                    pieces.append((shard[i]["doc_id"], start, length, crc, shard[i]["n_tokens"], sequence, offset))
                    offset += length
                sequence += 1
            names = [x.split()[0] for x in PIECES.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*pieces)], names)

    dealt = with_topic(rows, shared.value[0]).repartitionByRange("topic", "doc_id").sortWithinPartitions("topic", "doc_id", "n_tokens", "sums")
    return dealt.drop("topic").mapInArrow(fill, PIECES)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into windows of 2048 tokens."""
    return pack_documents(read_table(spark, root, "documents"), tokenizer_path())
