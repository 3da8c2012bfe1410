"""Collocations: phrases whose words stand together more often than chance explains.

Texts are coded by word. Phrases then grow word by word, for a phrase can only be frequent if what
remains without its first or last word is frequent, too. At each length, the frequent phrases lie in
double-array tries that every task receives. All places of a text walk down the trie at once, a level
per step; where a place ends in a frequent phrase and the next place does so, too, the two make a
candidate that is one word longer. Tasks count their candidates by these end states, and Spark adds
the counts up.

A trie holds a bounded number of phrases. If there are more, they are split by their first word, and
the texts are read once per trie. Words are coded by joins, so no table of all words has to fit anywhere.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartwise.llm.blocks import block_ids, packed, unpacked, values_by_code, with_values
from chartwise.llm.texts import bound_batches, texts
from chartwise.session import staged
from chartwise.sources.tables import read_table

LONGEST = 5
# Words of one language that make a block, and distinct ones among them.
BLOCK_WORDS, DISTINCT_WORDS = 2_000_000, 300_000
# Candidates that a task counts before it passes them on.
HELD = 4_000_000
# Phrases in one trie.
TRIE_PHRASES = 4_000_000

# Breaks become line ends and blanks become spaces; all else stays.
BREAKS = bytes.maketrans(b".,;:!?\x0b\x0c\r\t", b"\n\n\n\n\n\n\n\n\n ")
BLOCK = "block bigint, lang string, codes binary, words array<struct<code: int, word: string, n: bigint>>"


def coded_texts(docs: DataFrame) -> DataFrame:
    """The texts of each language in blocks: a code for every word and break, and the distinct words."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = block_ids()
        known: dict[str, defaultdict[bytes, int]] = {}
        held: dict[str, list[np.ndarray]] = {}

        def block(lang: str) -> pa.RecordBatch:
            words, codes = known.pop(lang), np.concatenate(held.pop(lang))
            times = np.bincount(codes, minlength=len(words))
            listed = pa.StructArray.from_arrays(
                [pa.array(np.arange(1, len(words), dtype=np.int32)), pa.array([*words][1:], pa.binary()).cast(pa.string()),
                 pa.array(times[1:])], ["code", "word", "n"])
            entries = pa.ListArray.from_arrays(pa.array([0, len(listed)], pa.int32()), listed)
            return pa.RecordBatch.from_arrays(
                [pa.array([next(numbers)]), pa.array([lang]), pa.array([packed(codes)]), entries],
                ["block", "lang", "codes", "words"])

        for batch in batches:
            parts = defaultdict(list)
            for lang, text in zip(batch["lang"].to_pylist(), texts(batch["text"])):
                parts[lang].append(text)
            for lang, found in parts.items():
                if lang not in known:
                    known[lang], held[lang] = defaultdict(count().__next__), []
                    known[lang][b"\n"]  # a break has code 0
                raw = "\n".join([*found, ""]).encode().lower().translate(BREAKS).replace(b"\n", b" \n ")
                words = list(filter(None, raw.split(b" ")))
                held[lang].append(np.fromiter(map(known[lang].__getitem__, words), np.int32, len(words)))
                if len(known[lang]) > DISTINCT_WORDS or sum(map(len, held[lang])) > BLOCK_WORDS:
                    yield block(lang)
        for lang in [*known]:
            yield block(lang)

    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    return rows.mapInArrow(code, BLOCK)


def numbered(rows: DataFrame, label: str) -> DataFrame:
    """``rows``, written down, with numbers from 1 on as ``id``: without gaps, in no special order."""
    parted = staged(rows.withColumn("_id", F.monotonically_increasing_id()), label)
    part, place = F.shiftright("_id", 33), F.col("_id").bitwiseAND((1 << 33) - 1)
    order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = parted.groupBy(part.alias("part")).count()
    starts = sizes.select("part", F.coalesce(F.sum("count").over(order), F.lit(0)).alias("_start"))
    return parted.join(starts, part == F.col("part")).withColumn("id", F.col("_start") + place + 1).drop("_id", "part", "_start")


class Trie:
    """Phrases of equal length in a double array, as word ids from 1 to ``words``.

    The child of state ``s`` by word ``w`` lies at ``base[s] + w`` if ``owner`` names ``s`` there. A word's
    first state is its id; ``ends`` holds the last state of every phrase.
    """

    def __init__(self, phrases: np.ndarray, words: int):
        self.base, self.owner = (np.full(words + 1, x, np.int32) for x in (0, -1))
        self.ends = phrases[:, 0].astype(np.int64)
        for level in phrases.T[1:]:
            pairs, which = np.unique(self.ends << 32 | level, return_inverse=True)
            self.ends = self.add(pairs >> 32, pairs & 0xFFFFFFFF, words)[which]

    def add(self, parents: np.ndarray, children: np.ndarray, words: int) -> np.ndarray:
        """Places for new ``children``, sorted by their parents; those of one parent keep their distances."""
        cuts = np.flatnonzero(np.diff(parents, prepend=-1))
        sizes = np.diff(np.append(cuts, len(parents)))
        free = np.ones(len(self.owner) + 2 * len(parents), bool)
        free[:len(self.owner)] = False
        places, at = np.zeros(len(parents), np.int64), len(self.owner)
        for k in np.argsort(-sizes, kind="stable")[:np.count_nonzero(sizes > 1)].tolist():
            far = children[cuts[k]:cuts[k] + sizes[k]] - children[cuts[k]]
            while True:
                if at + far[-1] >= len(free):
                    free = np.append(free, np.ones(len(free) + far[-1], bool))
                open_places = at + np.flatnonzero(free[at:at + 1024])
                fit = next((p for p in open_places.tolist() if p + far[-1] < len(free) and free[p + far].all()), None)
                if fit is not None:
                    break
                at += 1024
            places[cuts[k]:cuts[k] + sizes[k]] = fit + far
            free[fit + far] = False
        alone = cuts[sizes == 1]
        gaps = np.flatnonzero(free)[:len(alone)]
        places[alone[:len(gaps)]] = gaps
        places[alone[len(gaps):]] = len(free) + np.arange(len(alone) - len(gaps))

        # The first and the last place stay without an owner; steps out of the array end there.
        size = max(places.max(initial=0) + 2, len(self.owner))
        self.base = np.append(self.base, np.zeros(size - len(self.base), np.int32))
        self.owner = np.append(self.owner, np.full(size - len(self.owner), -1, np.int32))
        self.base[parents] = places - children
        self.owner[places] = parents
        return places

    def walk(self, ids: np.ndarray, words: int) -> np.ndarray:
        """The state at which ``words`` words from every place on end; 0 where they are no phrase's start."""
        state = ids.astype(np.int64)
        for level in range(1, words):
            alive = np.flatnonzero(state[:-level])
            word = ids[alive + level]
            ahead = np.clip(self.base[state[alive]] + word, 0, len(self.owner) - 1)
            state[alive] = np.where((self.owner[ahead] == state[alive]) & (word > 0), ahead, 0)
            state[len(state) - level:] = 0
        return state


def count_longer(coded: DataFrame, trie: Trie | None, words: int, whole: bool) -> DataFrame:
    """``state``, ``word`` and ``n``: how often ``word`` follows the phrases of ``words`` words in ``trie``.

    If the trie is ``whole``, a candidate also needs its last words to be a phrase of the trie. For single
    words there is no trie: their states are their ids.
    """
    shared = coded.sparkSession.sparkContext.broadcast(trie)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def counted() -> pa.RecordBatch:
            pairs, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays(
                [pa.array((pairs >> 32).astype(np.int32)), pa.array(pairs.astype(np.int32)), pa.array(n)], ["state", "word", "n"])

        for batch in batches:
            for value in batch["ids"]:
                ids = unpacked(value.as_py(), "i4")
                state = shared.value.walk(ids, words) if shared.value else ids.astype(np.int64)
                going_on = (state[:-words] > 0) & (ids[words:] > 0)
                if whole:
                    going_on &= state[1:len(state) - words + 1] > 0
                at = np.flatnonzero(going_on)
                held.append(state[at] << 32 | ids[at + words])
                if sum(map(len, held)) > HELD:
                    yield counted()
                    held = []
        if held:
            yield counted()

    pairs = coded.mapInArrow(count_pairs, "state int, word int, n bigint")
    return pairs.groupBy("state", "word").agg(F.sum("n").alias("n"))


def frequent_phrases(coded: DataFrame, words: DataFrame, min_count: int, trie_phrases: int = TRIE_PHRASES) -> DataFrame:
    """``ids`` and ``n`` of all phrases of 1 to ``LONGEST`` words that occur ``min_count`` times or more."""
    spark = coded.sparkSession
    levels = [words.select(F.array("id").alias("ids"), "n")]
    size = words.count()
    for length in range(2, LONGEST + 1):
        parts = -(-levels[-1].count() // trie_phrases) if length > 2 else 1
        longer = []
        for part in range(parts):
            if length == 2:
                found = count_longer(coded, None, 1, True).withColumn("before", F.array("state"))
            else:
                chosen = levels[-1].filter(F.pmod(F.xxhash64("ids"), F.lit(parts)) == part).select("ids").toArrow()["ids"]
                trie = Trie(chosen.combine_chunks().flatten().to_numpy().reshape(-1, length - 1), size)
                ends = spark.createDataFrame(pa.table({"state": trie.ends.astype(np.int32), "before": chosen}))
                found = count_longer(coded, trie, length - 1, parts == 1).filter(F.col("n") >= min_count).join(ends, "state")
            several = found.filter(F.col("n") >= min_count)
            longer.append(staged(several.select(F.concat("before", F.array("word")).alias("ids"), "n"), "phrases"))
        if all(x.isEmpty() for x in longer):
            break
        levels.append(reduce(DataFrame.unionByName, longer))
    return reduce(DataFrame.unionByName, levels)


def weakest_cuts(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """``phrases`` of several words with ``l``, ``r`` and ``score`` of the cut that binds them least."""
    cuts = phrases.filter(F.size("ids") > 1).withColumn("k", F.explode(F.sequence(F.lit(1), F.size("ids") - 1)))
    first, rest = (phrases.select(F.col("ids").alias(f"_{x}"), F.col("n").alias(x)) for x in "lr")
    known = cuts.join(first, F.slice("ids", F.lit(1), F.col("k")) == F.col("_l")).join(
        rest, F.slice("ids", F.col("k") + 1, F.size("ids") - F.col("k")) == F.col("_r")).join(totals, "lang")
    # Decimals of 38 digits hold these products exactly.
    wide = {c: F.col(c).cast("decimal(19,0)") for c in ("n", "total", "l", "r")}
    score = F.call_function("div", wide["n"] * wide["total"] * F.lit(1000), wide["l"] * wide["r"])
    least = F.min(F.struct(score.alias("score"), "k", "l", "r"))
    return known.groupBy("lang", "ids", "n", "total").agg(least.alias("cut")).select("lang", "ids", "n", "total", "cut.*")


def collocations(docs: DataFrame, min_count: int = 100, top: int = 2000, trie_phrases: int = TRIE_PHRASES) -> DataFrame:
    """The ``top`` phrases of 2 to 5 words per language that are bound most tightly.

    Words are parted by blanks; phrases don't reach across punctuation or line ends, and A-Z count as
    a-z. ``a`` is how often a phrase occurs (``min_count`` at least), ``l`` and ``r`` how often its two
    parts do, ``n`` the language's words, and ``score`` floor(1000 * a * n / (l * r)) for the cut where it
    is lowest. Phrases that always stand inside a longer one are left out. ``rank`` counts from 1 by
    score, then ``a``, then the phrase's bytes.

    Null texts count as empty, a null language as ``und``. Repeated rows count each time. An empty table
    gives an empty result. Needs ``text`` and ``lang``; other columns are ignored.
    """
    bound_batches(docs.sparkSession)
    blocks = staged(coded_texts(docs), "coded-texts")
    entries = blocks.select("block", "lang", F.inline("words"))
    counted = entries.groupBy("lang", "word").agg(F.sum("n").alias("n"))
    totals = staged(entries.groupBy("lang").agg(F.sum("n").alias("total")), "language-words")
    words = staged(numbered(counted.filter(F.col("n") >= min_count), "words"), "numbered-words")

    def recode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = []
            for codes, entries in zip(batch["codes"], batch["entries"]):
                codes = unpacked(codes.as_py(), "i4")
                ids.append(packed(values_by_code(entries, codes.max() + 1, "id").astype(np.int32)[codes]))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary())], ["ids"])

    # Rare words go on with id 0, so what is joined and gathered grows with the texts alone.
    known = entries.join(words.select("lang", "word", "id"), ["lang", "word"], "left").select(
        "block", "code", F.coalesce("id", F.lit(0)).alias("id"))
    coded = staged(with_values(blocks.select("block", "codes"), known, "id").mapInArrow(recode, "ids binary"), "word-ids")

    first_word = words.select(F.col("id").cast("int").alias("_id"), "lang")
    phrases = frequent_phrases(coded, words.select(F.col("id").cast("int").alias("id"), "n"), min_count, trie_phrases)
    phrases = staged(phrases.join(first_word, F.col("ids")[0] == F.col("_id")).drop("_id"), "frequent-phrases")
    # A phrase that always stands in a longer one also does so in one that is a single word longer.
    longer = phrases.filter(F.size("ids") > 2)
    inner = [F.slice("ids", F.lit(start), F.size("ids") - 1) for start in (1, 2)]
    around = longer.select(F.explode(F.array(*inner)).alias("ids"), F.col("n").alias("_n"))
    always = around.groupBy("ids").agg(F.max("_n").alias("n"))
    scored = weakest_cuts(phrases, totals).join(always, ["ids", "n"], "left_anti")

    spelled = scored.select("ids", F.posexplode("ids").alias("at", "id")).join(words.select("id", "word"), "id")
    spelled = spelled.groupBy("ids").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("words"))
    named = scored.join(spelled, "ids").withColumn("phrase", F.array_join("words.word", " "))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("n"), "phrase")
    best = named.withColumn("rank", F.row_number().over(order).cast("long")).filter(F.col("rank") <= top)
    return best.select("lang", "rank", "phrase", F.col("n").alias("a"), "l", "r", F.col("total").alias("n"), "score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 most tightly bound phrases of each language in all documents."""
    return collocations(read_table(spark, root, "documents"))
