"""Byte-pair encoding and decoding of whole texts, equal to the tokenizer's own.

A text falls into words with their leading space, and the tokenizer never merges across them.
Frequent words come from a transducer with their ids; all others are merged exactly by the
tokenizer's rules, once for as long as they are remembered. Decoding joins the bytes of the ids.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from mmap import mmap

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tiktoken import Encoding
from tokenizers import Tokenizer

from chartwise.llm.texts import bound_batches, texts
from chartwise.llm.transducer import Transducer, compile_words, map_file
from chartwise.session import shared_dir, staged
from chartwise.sources.tables import read_table

# Words compiled into the transducer, and the longest of them in bytes.
LEXICON_WORDS = 30_000
LEXICON_BYTES = 24
# Words a worker remembers before it starts afresh, and characters it handles at once.
MEMO_WORDS = 250_000
BLOCK_CHARS = 500_000

SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORDS = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
SPACE_RUN = re.compile(r"\s\s|\0")
# How byte-level tokenizers of this family split a word before merging.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def tokenizer_path(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def split_words(text: str) -> list[str]:
    """``text`` in pieces that the tokenizer treats apart: words with the space before them."""
    if SPACE_RUN.search(text):
        return WORDS.findall(text)
    return text.replace(" ", "\0 ").split("\0")


def byte_pieces(tokenizer: Tokenizer) -> tuple[list[bytes], dict[int, str]]:
    """The bytes of every id, and the added tokens, which match as a whole."""
    # Byte-level vocabularies write every byte as one printable character.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    value = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    added = {i: t.content for i, t in tokenizer.get_added_tokens_decoder().items()}
    pieces = [b""] * tokenizer.get_vocab_size()
    for piece, i in tokenizer.get_vocab().items():
        pieces[i] = added[i].encode() if i in added else bytes(value[c] for c in piece)
    return pieces, added


class Encoder:
    """Encodes texts to ids, as little-endian 32-bit integers.

    The tokenizer file's ids must follow the order of its merges; words are then merged by id.
    """

    def __init__(self, path: str, lexicon: bytes | mmap | None = None):
        self.pieces, added = byte_pieces(Tokenizer.from_file(path))
        self.added = {content: array("I", [i]).tobytes() for i, content in added.items()}
        self.special = re.compile(f"({'|'.join(map(re.escape, self.added))})") if added else None
        ranks = {piece: i for i, piece in enumerate(self.pieces) if i not in added}
        self.merge = Encoding("words", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.lexicon = Transducer(lexicon) if lexicon else None
        self.memo: dict[str, bytes] = {"": b"", **self.added}

    def encode_whole(self, text: str) -> bytes:
        """The ids of one text, merged without remembering its words."""
        parts = self.special.split(text) if self.special else [text]
        return b"".join(self.added[p] if i % 2 else array("I", self.merge(p)).tobytes() for i, p in enumerate(parts))

    def split(self, text: str) -> list[str]:
        if self.special and self.special.search(text):
            parts = self.special.split(text)
            return list(chain.from_iterable([p] if i % 2 else split_words(p) for i, p in enumerate(parts) if p))
        return split_words(text)

    def learn(self, words: list[str]) -> None:
        """Look new words up, or merge them."""
        found = self.lexicon.find([w.encode() for w in words]) if self.lexicon else [None] * len(words)
        for word, ids in zip(words, found):
            self.memo[word] = array("I", self.merge(word)).tobytes() if ids is None else ids

    def encode(self, column: pa.Array) -> Iterator[bytes]:
        """The ids of every text of a column, a block of texts at a time."""
        block: list[list[str]] = []
        size = 0
        for text in chain(texts(column), [None]):
            if text is not None:
                block.append(self.split(text))
                size += len(text)
            if text is None or size >= BLOCK_CHARS:
                words = set(chain.from_iterable(block))
                new = words.difference(self.memo)
                if len(self.memo) + len(new) > MEMO_WORDS:
                    self.memo = {"": b"", **self.added}
                    new = words.difference(self.memo)
                if new:
                    self.learn(list(new))
                for part in block:
                    yield b"".join(map(self.memo.__getitem__, part))
                block, size = [], 0


@lru_cache(maxsize=1)
def plain_encoder(path: str) -> Encoder:
    """The encoder of a tokenizer file; a worker loads it once for all its tasks."""
    return Encoder(path)


def decode(ids: list[int], pieces: list[bytes]) -> str:
    """The text of ``ids``, given the bytes of every id."""
    return b"".join(map(pieces.__getitem__, ids)).decode("utf-8", "replace")


def frequent_words(docs: DataFrame, words: int = LEXICON_WORDS) -> list[str]:
    """The most frequent words of all texts that are short enough for the lexicon, at most ``words``.

    The counts are written once. A histogram of them gives the count that a word needs, and only words
    above it are collected, however many tasks hold them. Words seen once are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def partial() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in texts(batch["text"]):
                counts.update(split_words(text))
                if len(counts) > MEMO_WORDS:
                    yield partial()
                    counts.clear()
        yield partial()

    counted = docs.select("text").mapInArrow(count, "word string, n bigint")
    short = counted.filter((F.octet_length("word") <= LEXICON_BYTES) & (F.col("word") != ""))
    totals = short.groupBy("word").agg(F.sum("n").alias("n")).filter("n > 1")
    # Sixteen classes for every doubling of the count.
    classed = staged(totals.withColumn("level", F.floor(F.log2("n") * 16).cast("int")), "word-counts")
    needed, held = None, 0
    for row in classed.groupBy("level").count().orderBy(F.desc("level")).collect():
        held += row["count"]
        if held > words:
            break
        needed = row["level"]
    return [] if needed is None else [r["word"] for r in classed.filter(F.col("level") >= needed).select("word").collect()]


def compile_lexicon(words: list[str], path: str) -> bytes:
    merge = Encoder(path).merge
    return compile_words({word.encode(): merge(word) for word in words})


def ship(spark: SparkSession, block: bytes) -> str:
    """Send ``block`` to every machine as a file; returns its name for ``SparkFiles.get``."""
    name = f"lexicon-{uuid.uuid4().hex}"
    context = spark.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(f"{shared_dir(spark)}/{name}")
    out = path.getFileSystem(context._jsc.hadoopConfiguration()).create(path)
    out.write(bytearray(block))
    out.close()
    context.addFile(path.toString())
    return name


TOKENS = "struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>"


def token_digests(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` for every row of ``docs``.

    The first digest is that of the decimal ids joined by commas, the other that of the decoded
    text. Null texts count as empty and have no tokens. Repeated rows give equal rows. ``path``
    names a byte-level tokenizer file that every executor can read. Needs ``doc_id`` and
    ``text``; other columns are ignored.
    """
    bound_batches(docs.sparkSession)
    lexicon = ship(docs.sparkSession, compile_lexicon(frequent_words(docs), path))

    @F.arrow_udf(TOKENS)
    def digests(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(path, map_file(SparkFiles.get(lexicon)))
        decimal = [str(i) for i in range(len(encoder.pieces))]
        for column in columns:
            rows = []
            for block in encoder.encode(column):
                ids = np.frombuffer(block, "<u4").tolist()
                listed = ",".join(map(decimal.__getitem__, ids))
                rows.append((
                    len(ids), hashlib.sha256(listed.encode()).hexdigest(),
                    hashlib.sha256(decode(ids, encoder.pieces).encode()).hexdigest(),
                ))
            n, ids_sha, text_sha = zip(*rows) if rows else ((), (), ())
            yield pa.StructArray.from_arrays(
                [pa.array(n, pa.int64()), pa.array(ids_sha, pa.string()), pa.array(text_sha, pa.string())],
                ["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digests("text").alias("tokens")).select("doc_id", "tokens.*")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of all documents with the 50k byte-level vocabulary."""
    return token_digests(read_table(spark, root, "documents"), tokenizer_path())
