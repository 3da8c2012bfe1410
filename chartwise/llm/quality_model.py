"""Quality classifier: kernel ridge scores from text statistics, calibrated to probabilities.

One pass over the texts turns every document into a short vector of statistics. Random Fourier
features map that vector so that plain ridge regression on them approximates regression with a
Gaussian kernel. Each partition adds up its part of the normal equations and Spark sums the
parts, so fitting reads all labelled rows and moves only matrices of a fixed size. Isotonic
regression over score bins then turns raw scores into probabilities that never fall as the raw
score rises.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartwise.llm.texts import bound_batches, texts
from chartwise.session import staged
from chartwise.sources.tables import read_table

SPACES = " \t\n\x0b\x0c\r"
STATISTICS = 14
FEATURES = 192
RIDGE = 1e-3
# Kernel width in standardised units, for distances over all statistics.
WIDTH = 4.0
SCORE_BINS = 2048
# Sums are kept as whole multiples of this step, so their order does not matter.
STEP = 2.0**-24


def statistics(text: str) -> list[float]:
    """Length, alphabet, repetition and layout of one text; an empty text gives zeros."""
    if not text:
        return [0.0] * STATISTICS
    raw = text.encode()
    words, lines = raw.split(), text.split("\n")
    n = max(1, len(words))
    codes = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) / len(raw)
    letters = codes[65:91].sum() + codes[97:123].sum() + codes[128:].sum()
    used = codes[codes > 0]
    counts = Counter(words)
    return [
        np.log1p(len(text)),
        np.log1p(len(words)),
        len(text) / n,
        letters,
        codes[65:91].sum() / max(letters, 1e-9),
        codes[48:58].sum(),
        codes[[33, 35, 36, 37, 38, 42, 60, 62, 124]].sum(),
        codes[[44, 46, 58, 59, 63]].sum(),
        codes[128:].sum(),
        -(used * np.log(used)).sum(),
        len(counts) / n,
        max(counts.values(), default=0) / n,
        len(set(zip(words, words[1:]))) / n,
        1 - len(set(lines)) / len(lines),
    ]


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def text_statistics(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for column in columns:
        yield pa.array([statistics(text) for text in texts(column)], pa.list_(pa.float64()))


class Kernel:
    """Standardises statistics and maps them to random Fourier features."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, features: int = FEATURES, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.mean, self.spread = mean, np.where(spread > 1e-9, spread, 1.0)
        self.waves = draw.normal(0, 1 / WIDTH, (len(mean), features))
        self.phases = draw.uniform(0, 2 * np.pi, features)

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        near = np.clip((rows - self.mean) / self.spread, -8, 8)
        waves = np.cos(near @ self.waves + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(rows), 1))])


def matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), STATISTICS)


def fit_kernel(rows: DataFrame) -> Kernel:
    """Means and spreads of the statistics over the labelled rows."""
    cells = [F.col("statistics")[i] for i in range(STATISTICS)]
    found = rows.agg(*[F.avg(c) for c in cells], *[F.stddev_pop(c) for c in cells]).first()
    figures = np.array([x or 0.0 for x in found])
    return Kernel(figures[:STATISTICS].round(6), figures[STATISTICS:].round(6))


def fit_ridge(rows: DataFrame, kernel: Kernel) -> np.ndarray:
    """Ridge weights from normal equations that are summed over partitions.

    A partition yields the cells of one matrix, whatever its number of rows.
    """
    size = FEATURES + 2

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((size, size))
        for batch in batches:
            x = np.hstack([kernel(matrix(batch["statistics"])), batch["label"].to_numpy()[:, None]])
            sums += x.T @ x
        at = np.flatnonzero(np.triu(np.ones((size, size))))
        cells = np.rint(sums.ravel()[at] / STEP).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(cells)], ["cell", "steps"])

    cells = rows.select("statistics", "label").mapInArrow(add, "cell bigint, steps bigint")
    table = cells.groupBy("cell").agg(F.sum("steps").alias("steps")).toPandas()
    sums = np.zeros(size * size)
    sums[table["cell"].to_numpy(int)] = table["steps"].to_numpy(float) * STEP
    sums = sums.reshape(size, size)
    sums = np.triu(sums) + np.triu(sums, 1).T
    rows_seen = max(sums[-2, -2], 1.0)
    return np.linalg.solve(sums[:-1, :-1] / rows_seen + RIDGE * np.eye(size - 1), sums[:-1, -1] / rows_seen)


def isotonic(sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Non-decreasing means, by pooling adjacent bins that are out of order."""
    blocks: list[list[float]] = []
    for total, count in zip(sums, counts):
        blocks.append([total, count, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            total, count, width = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + count, blocks[-1][2] + width]
    return np.repeat([t / c for t, c, _ in blocks], [w for *_, w in blocks])


def score_bin(raw: Column) -> Column:
    """Bin of a raw ridge score; scores of labels 0 and 1 lie around 0 and 1."""
    return F.least(F.greatest(F.floor((raw + 0.5) * (SCORE_BINS / 2)), F.lit(0)), F.lit(SCORE_BINS - 1)).cast("int")


def calibration(scored: DataFrame) -> list[float]:
    """Probability of label 1 for every bin, from rows with ``raw`` and ``label``.

    A weak prior of one row at the overall mean keeps bins without rows defined.
    """
    table = scored.groupBy(score_bin(F.col("raw")).alias("bin")).agg(
        F.sum("label").alias("ones"), F.count("*").alias("n")).toPandas()
    sums, counts = np.zeros(SCORE_BINS), np.zeros(SCORE_BINS)
    sums[table["bin"].to_numpy(int)], counts[table["bin"].to_numpy(int)] = table["ones"], table["n"]
    mean = sums.sum() / counts.sum() if counts.sum() else 0.5
    # Bins without rows lean on their neighbours: their weight is next to nothing.
    return isotonic(sums + 1e-6 * mean, counts + 1e-6).clip(0, 1).tolist()


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score``, the calibrated probability of label 1, for every row of ``docs``.

    ``labels`` holds ``doc_id`` and ``label`` (0 or 1) of the rows to learn from; null labels are
    left out. Three quarters of them fit the ridge scores, the rest the calibration. Null texts
    count as empty. Without labels every score is 0.5. Other columns are ignored.
    """
    bound_batches(docs.sparkSession)
    known = staged(docs.select("doc_id", text_statistics("text").alias("statistics")), "text-statistics")
    fold = F.pmod(F.xxhash64("doc_id"), F.lit(4))
    marked = labels.filter("label IS NOT NULL").select("doc_id", F.col("label").cast("double").alias("label"))
    rows = known.join(marked, "doc_id").withColumn("fold", fold)
    kernel = fit_kernel(rows)
    weights = fit_ridge(rows.filter("fold > 0"), kernel)

    @F.arrow_udf("double")
    def raw_score(column: pa.Array) -> pa.Array:
        return pa.array(kernel(matrix(column)) @ weights)

    steps = calibration(rows.filter("fold = 0").select("label", raw_score("statistics").alias("raw")))
    shares = F.array(*map(F.lit, steps))
    return known.select("doc_id", raw_score("statistics").alias("raw")).select(
        "doc_id", F.element_at(shares, score_bin(F.col("raw")) + 1).alias("score"))


def in_fold(folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the id, written as text, leaves remainder ``fold``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned without the held-out fifth of the ids."""
    labels = read_table(spark, root, "labels").filter(~in_fold(5, 0))
    scored = score_quality(read_table(spark, root, "documents"), labels.select("doc_id", F.col("quality").alias("label")))
    return scored.select(
        "doc_id", in_fold(5, 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
