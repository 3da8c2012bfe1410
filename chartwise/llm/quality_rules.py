"""Quality rules: repetition and length limits, then a likelihood ratio of hashed n-grams.

The texts of a trusted set and of the whole corpus each give a multinomial over hashed unigrams
and bigrams of word pieces. A document scores the mean log-likelihood ratio of its n-grams, so
its length does not matter, and every document at or above one fixed threshold stays.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.llm.texts import bound_batches, texts
from chartwise.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
BUCKETS = 1 << 16
# Mean log-likelihood ratio below which a document is unlike the trusted texts.
MIN_RATIO = -0.5
# Trusted documents to learn from; the corpus side always counts every document.
TRUSTED_ROWS = 20_000
MEMO_WORDS = 250_000
# Texts whose n-grams are counted at once.
BLOCK_ROWS = 500

PIECES = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^0-9A-Za-z\x80-\xff]+")
VERDICT = (
    "struct<n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint, "
    "n_repeat_words: bigint, base_failed: boolean, ratio: double>"
)


class PieceCodes(dict):
    """Hash codes of the pieces of a word, remembered for up to ``MEMO_WORDS`` words.

    Three codes of 16 bits share one integer, so a text's words map to one array; the pieces of a
    word after its second share the third code.
    """

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MEMO_WORDS:
            self.clear()
        pieces = PIECES.findall(word)
        packed = 0
        for piece in (*pieces[:2], b"".join(pieces[2:])):
            packed = packed << 16 | (piece and zlib.crc32(piece) % (BUCKETS - 1) + 1 or 0)
        self[word] = packed
        return packed


def grams(words: list[bytes], codes: PieceCodes) -> np.ndarray:
    """Buckets of a text's n-grams: unigrams below ``BUCKETS``, bigrams from there on."""
    packed = np.fromiter(map(codes.__getitem__, words), np.int64, len(words))
    one = (packed[:, None] >> np.array([32, 16, 0]) & (BUCKETS - 1)).ravel()
    one = one[one > 0]
    return np.concatenate([one, BUCKETS + (one[:-1] * 40_503 + one[1:]) % BUCKETS])


def repeated_window_words(words: list[bytes]) -> int:
    """Words inside 3-word windows that occur at least twice in the text."""
    n = len(words)
    if n < 4:
        return 0
    number = dict(zip(words, range(n)))
    at = np.fromiter(map(number.__getitem__, words), np.int64, n)
    pairs = at[:-1] * n + at[1:]
    if n > 2_000_000:  # three numbers no longer fit one integer
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * n + at[2:]
    order = np.argsort(windows, kind="stable")
    same = np.diff(windows[order]) == 0
    if not same.any():
        return 0
    covered = np.zeros(n, bool)
    for twice in (order[1:][same], order[:-1][same]):
        for shift in range(3):
            covered[twice + shift] = True
    return int(covered.sum())


def gram_counts(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """How often each n-gram bucket occurs in all ``docs`` and in the ``trusted`` ones."""
    marked = docs.select("doc_id", "text").join(
        F.broadcast(trusted.select("doc_id").distinct().withColumn("trusted", F.lit(True))), "doc_id", "left",
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, sums = PieceCodes(), np.zeros((2, 2 * BUCKETS), np.int64)
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                block = batch.slice(at, BLOCK_ROWS)
                found = [grams(text.encode().split(), codes) for text in texts(block["text"])]
                good = [one for one, trusted in zip(found, block["trusted"].to_pylist()) if trusted]
                for row, parts in zip(sums, (found, good)):
                    if parts:
                        row += np.bincount(np.concatenate(parts), minlength=2 * BUCKETS)
        used = np.flatnonzero(sums[0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(sums[0][used]), pa.array(sums[1][used])], ["gram", "n_all", "n_trusted"],
        )

    counted = marked.select("text", "trusted").mapInArrow(count, "gram bigint, n_all bigint, n_trusted bigint")
    return counted.groupBy("gram").agg(F.sum("n_all").alias("n_all"), F.sum("n_trusted").alias("n_trusted"))


def log_ratios(counts: DataFrame) -> np.ndarray:
    """Log-likelihood ratio, trusted to all, of every bucket; 0 everywhere without trusted texts.

    The table has at most ``2 * BUCKETS`` rows, whatever the corpus.
    """
    table = counts.toPandas()
    sums = np.zeros((2, 2 * BUCKETS))
    sums[:, table["gram"].to_numpy(int)] = table[["n_all", "n_trusted"]].to_numpy(float).T
    if not sums[1].any():
        return np.zeros(2 * BUCKETS)
    shares = []
    for row in sums:
        parts = row.reshape(2, BUCKETS)
        shares.append(((parts + 0.5) / (parts.sum(axis=1, keepdims=True) + 0.5 * BUCKETS)).ravel())
    return np.log(shares[1] / shares[0])


def judge(text: str, words: list[bytes], codes: PieceCodes, ratios: np.ndarray) -> tuple:
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    n, repeated = len(words), repeated_window_words(words)
    return (
        n,
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated,
        n < MIN_WORDS or 100 * repeated > MAX_REPEATED_PERCENT * n,
        float(ratios[grams(words, codes)].mean()) if words else 0.0,
    )


def with_verdicts(docs: DataFrame, trusted: DataFrame, name: str = "verdict") -> DataFrame:
    """``docs`` with one more column, a struct of the rules' figures and the ``ratio``.

    ``trusted`` lists the ``doc_id`` of trusted documents, a set small enough to broadcast. Null
    texts count as empty: they have no words and fail the length rule. Repeated rows are judged
    alike; other columns pass through.
    """
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(log_ratios(gram_counts(docs, trusted)))

    @F.arrow_udf(VERDICT)
    def verdicts(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codes, ratios = PieceCodes(), shared.value
        for column in columns:
            found = [judge(text, text.encode().split(), codes, ratios) for text in texts(column)]
            fields = "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed ratio".split()
            kinds = [pa.int64()] * 5 + [pa.bool_(), pa.float64()]
            parts = list(zip(*found)) or [[]] * len(fields)
            yield pa.StructArray.from_arrays([pa.array(p, k) for p, k in zip(parts, kinds)], fields)

    return docs.withColumn(name, verdicts("text"))


def trusted_documents(labels: DataFrame, rows: int = TRUSTED_ROWS) -> DataFrame:
    """Up to ``rows`` documents labelled as good, chosen by a hash of their id."""
    good = labels.filter("quality = 1 AND doc_id IS NOT NULL").select("doc_id")
    return good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)


def keep_good_documents(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """The rows of ``docs``, with their columns, that pass the length, repetition and ratio rules.

    Null and empty texts have no words and go. Ids play no part, so repeated rows share a verdict.
    """
    judged = with_verdicts(docs, trusted, "_verdict")
    return judged.filter(f"NOT _verdict.base_failed AND _verdict.ratio >= {MIN_RATIO}").drop("_verdict")


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document's word, symbol and repetition counts and whether it stays."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    judged = with_verdicts(docs, trusted_documents(read_table(spark, root, "labels")))
    return judged.select("doc_id", "verdict.*").withColumn(
        "kept", ~F.col("base_failed") & (F.col("ratio") >= MIN_RATIO)
    )
