"""Toxicity scores from a weighted lexicon, matched in one pass per text.

Texts are folded first: lower case, letters of other alphabets that look Latin, and digits or
signs that stand in for letters. An Aho-Corasick automaton then finds every lexicon entry at the
start of a word. Exceptions cancel entries: a longer beginning cancels the entry it starts with, and a
phrase of two or three words cancels every entry inside it. The sum of
weights is divided by the text's length in words and calibrated to a probability.

The lexicon is learned from labelled texts: the shortest word beginnings that are far more common
in toxic texts than in others, with the log of that ratio as weight.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.llm.quality_model import in_fold, isotonic
from chartwise.llm.texts import bound_batches, texts
from chartwise.sources.tables import read_table

# Labelled texts to learn from, at most.
TRAINING_ROWS = 20_000
MIN_TEXTS = 3
# An entry is at least this many times as common in toxic texts as in others.
MIN_RATIO = 25.0
STEM_LENGTHS = range(3, 13)
# Lengths of exception phrases.
PHRASE_WORDS = (2, 3)
DENSITY_BINS = 64

# Characters that look like a Latin letter, and digits and signs used in place of one.
LOOKALIKES = {
    "а": "a", "в": "b", "е": "e", "ё": "e", "і": "i", "ї": "i", "ј": "j", "к": "k", "м": "m", "н": "h",
    "о": "o", "р": "p", "с": "c", "т": "t", "у": "y", "х": "x", "ѕ": "s", "ԁ": "d", "ո": "n",
    "α": "a", "β": "b", "ε": "e", "η": "n", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t",
    "υ": "u", "χ": "x", "ı": "i", "ɑ": "a", "ɡ": "g", "ℓ": "l",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s",
}
FULL_WIDTH = {chr(0xFF41 + i): chr(97 + i) for i in range(26)}
BREAKS = dict.fromkeys("\t\n\x0b\x0c\r.,;:!?\"'()[]{}<>|/\\-_*#%&+=~^`«»“”‘’…–—¡¿", " ")
INVISIBLE = dict.fromkeys("\xad\u200b\u200c\u200d\u2060\ufeff")
FOLDED = str.maketrans({**LOOKALIKES, **FULL_WIDTH, **BREAKS, **INVISIBLE})


def fold(text: str) -> str:
    """``text`` in lower case with stand-ins for letters replaced, words set off by spaces."""
    return f" {text.lower().translate(FOLDED)} "


def stems(text: str) -> set[str]:
    """The beginnings of a text's words."""
    return {w[:n] for w in set(fold(text).split()) for n in STEM_LENGTHS if n <= len(w)}


def find_entries(folded: str, entries: ahocorasick.Automaton) -> dict[int, float]:
    """Weights of the entries in a folded text by the place of the space before them."""
    hits: dict[int, float] = {}
    harmless = []
    for end, (length, weight) in entries.iter(folded):
        if weight is None:
            harmless.append(range(end - length, end))
        else:
            hits[end - length] = weight  # a longer entry at the same place comes later and decides
    for phrase in harmless:
        for place in phrase:
            hits.pop(place, None)
    return hits


def phrases(text: str, entries: ahocorasick.Automaton) -> set[str]:
    """Phrases of two and three words, not parted by signs, that hold an entry."""
    folded = fold(text)
    hits = [place for place, weight in find_entries(folded, entries).items() if weight]
    if not hits:
        return set()
    words = folded.split(" ")
    at = {place - 1: i for i, place in enumerate(accumulate((len(w) + 1 for w in words), initial=0))}
    starts = {(at[place] - back, n) for place in hits for n in PHRASE_WORDS for back in range(n)}
    found = (words[start:start + n] for start, n in starts if start > 0)
    return {" ".join(phrase) for phrase in found if all(phrase)}


def text_counts(rows: DataFrame, parts: Callable[[str], set[str]]) -> DataFrame:
    """In how many toxic and other texts each of their ``parts`` occurs; ``rows`` has text and label."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, label in zip(texts(batch["text"]), batch["label"].to_pylist()):
                found[label].update(parts(text))
        keys = list(found[0].keys() | found[1].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.string()), *(pa.array([found[k][s] for s in keys], pa.int64()) for k in (1, 0))],
            ["part", "toxic", "other"],
        )

    counted = rows.select("text", "label").mapInArrow(count, "part string, toxic bigint, other bigint")
    return counted.groupBy("part").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))


def learn_lexicon(rows: DataFrame) -> dict[str, float]:
    """Weights of lexicon entries; exceptions have weight 0, and those with a space are phrases.

    ``rows`` holds at most ``TRAINING_ROWS`` texts, which also bounds what reaches the driver.
    """
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    ratio = lambda r: ((r["toxic"] + 0.5) / (sizes.get(1, 0) + 1)) / ((r["other"] + 0.5) / (sizes.get(0, 0) + 1))
    frequent = [r for r in text_counts(rows, stems).filter(f"toxic + other >= {MIN_TEXTS}").toLocalIterator()
                if r["toxic"] >= MIN_TEXTS or r["other"] >= MIN_TEXTS]
    lexicon: dict[str, float] = {}
    for row in sorted(frequent, key=lambda r: len(r["part"])):
        stem = row["part"]
        parent = next((stem[:n] for n in STEM_LENGTHS if n < len(stem) and lexicon.get(stem[:n])), None)
        if parent is None and row["toxic"] >= MIN_TEXTS and ratio(row) >= MIN_RATIO:
            lexicon[stem] = math.log(ratio(row))
        elif parent is not None and row["other"] >= MIN_TEXTS and ratio(row) < 1:
            lexicon[stem] = 0.0
    if lexicon:
        around = text_counts(rows, partial(phrases, entries=automaton(lexicon)))
        harmless = around.filter(f"other >= {MIN_TEXTS}").toLocalIterator()
        lexicon |= {r["part"]: 0.0 for r in harmless if ratio(r) < 1}
    return lexicon


def automaton(lexicon: dict[str, float]) -> ahocorasick.Automaton | None:
    if not lexicon:
        return None
    found = ahocorasick.Automaton()
    for entry, weight in lexicon.items():
        if " " in entry:
            found.add_word(f" {entry} ", (len(entry) + 1, None))
        else:
            found.add_word(f" {entry}", (len(entry), weight))
    found.make_automaton()
    return found


def density(text: str, entries: ahocorasick.Automaton | None) -> float:
    """Weight of the lexicon entries in a text for every hundred words."""
    if entries is None or not text:
        return 0.0
    folded = fold(text)
    hits = find_entries(folded, entries)
    return 100 * sum(hits.values()) / max(1, len(folded.split())) if hits else 0.0


def density_bin(value: Column) -> Column:
    """Bin 0 holds texts without a hit, the others densities on a log scale."""
    scale = F.floor(F.log2(value) * 4 + 32)
    return F.when(value <= 0, 0).otherwise(F.least(F.greatest(scale, F.lit(1)), F.lit(DENSITY_BINS - 1))).cast("int")


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score``, the probability that a text is toxic, for every row of ``docs``.

    ``labels`` holds ``doc_id`` and ``label`` (0 or 1); null labels are left out. At most
    ``TRAINING_ROWS`` of them are used, chosen by a hash of the id: three quarters for the lexicon,
    the rest for the calibration. Null texts count as empty, repeated rows get equal scores. Without labels every score is the
    same. Other columns are ignored.
    """
    bound_batches(docs.sparkSession)
    chosen = labels.filter("label IS NOT NULL AND doc_id IS NOT NULL").select(
        "doc_id", F.col("label").cast("int").alias("label"),
    ).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(4))
    lexicon = learn_lexicon(rows.filter(part > 0))

    @F.arrow_udf("double")
    def densities(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        entries = automaton(lexicon)
        for column in columns:
            yield pa.array([density(text, entries) for text in texts(column)], pa.float64())

    table = rows.filter(part == 0).select("label", density_bin(densities("text")).alias("bin")).groupBy("bin").agg(
        F.sum("label").alias("ones"), F.count("*").alias("n")).toPandas()
    sums, counts = np.full(DENSITY_BINS, 1e-6), np.full(DENSITY_BINS, 2e-6)
    sums[table["bin"].to_numpy(int)] += table["ones"].to_numpy(float)
    counts[table["bin"].to_numpy(int)] += table["n"].to_numpy(float)
    shares = F.array(*map(F.lit, isotonic(sums, counts).tolist()))
    return docs.select("doc_id", F.element_at(shares, density_bin(densities("text")) + 1).alias("score"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learned without the held-out quarter of the ids."""
    labels = read_table(spark, root, "labels").filter(~in_fold(4, 2))
    scored = score_toxicity(read_table(spark, root, "documents"), labels.select("doc_id", F.col("toxic").alias("label")))
    return scored.select(
        "doc_id", in_fold(4, 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
