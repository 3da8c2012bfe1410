"""Mixing of sources to target weights, by weighted fair queueing.

The mix takes as many words as the documents hold. Each source gets a share by its weight, but at
most ``passes`` times its own words; what is too much goes to the others by weight.

Every source queues its documents in a fixed shuffled order, once per pass. A document's virtual
finish time is the number of its source's words up to its end, divided by the source's target.
Served in the order of these times, all sources reach their targets together. The mix is this
order up to its budget of words. Documents that are long for their source queue in parts, so no
source strays from its target by more than a part of a few thousandths.

Neither a source nor the whole queue is sorted in one task. Both are cut into ranges of bounded
size, whose totals say where each range begins. Fair queueing serves a steady number of words
per unit of virtual time, so equal stretches of time hold about equal parts of the mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartwise.session import staged
from chartwise.sources.tables import read_table

# Rows that a range holds on average.
RANGE_ROWS = 100_000
# A part of a document has at most this share of its source's target, or one word.
PARTS = 400


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``size`` in words and ``place``, the shuffled order of a source's documents."""
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]++"))
    return docs.select("doc_id", "source", words.cast("long").alias("size"), F.xxhash64("doc_id", "text").alias("place"))


def repeating_weights(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """``source`` and ``weight``: the sources by code point, null last, take the weights in turn."""
    order = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(order) - 1) % len(weights)
    listed = F.array(*[F.lit(float(w)) for w in weights])
    return sizes.select("source").distinct().select("source", F.get(listed, turn).alias("weight"))


def source_targets(sizes: DataFrame, weights: DataFrame, passes: int) -> DataFrame:
    """One row per source: ``source``, ``no``, ``source_size``, ``rows`` and ``target`` words.

    The mix's ``budget`` of words and its number of ``ranges`` stand in every row.

    Sources are taken in the order in which a rising level of words per weight fills them up. The
    level that spends the budget is the highest that any of them would leave for the rest.
    """
    found = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    given = weights.select(F.col("source").alias("_source"), "weight")
    known = found.join(given, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    most = F.col("source_size") * passes
    order = Window.orderBy(most / F.col("weight"), F.col("source").isNull(), "source")
    full = F.coalesce(F.sum(most).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    ranges = F.ceil(F.sum(F.col("rows") + PARTS).over(everything) / RANGE_ROWS)
    leveled = known.select(
        "*", F.row_number().over(order).alias("no"), F.sum("source_size").over(everything).alias("budget"),
        ranges.alias("ranges"), full.alias("full"), open_weight.alias("open_weight"))
    level = F.max((F.col("budget") - F.col("full")) / F.col("open_weight")).over(everything)
    target = F.least(most.cast("double"), F.col("weight") * level)
    return leveled.select("source", "no", "source_size", "rows", target.alias("target"), "budget", "ranges")


def begins(rows: DataFrame, by: list[str], cell: str, amount: str, name: str) -> DataFrame:
    """``rows`` with the sum of ``amount`` over all smaller cells of the same ``by`` as ``name``."""
    order = Window.partitionBy(*by).orderBy(cell).rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(*by, cell).agg(F.sum(amount).alias("_total"))
    starts = totals.select(*by, cell, F.coalesce(F.sum("_total").over(order), F.lit(0)).alias(name))
    return rows.join(starts, [*by, cell])


def serve(sizes: DataFrame, targets: DataFrame, passes: int) -> DataFrame:
    """The parts of all documents in the queue: ``no``, ``start`` (names the document in its source),
    ``doc_id``, ``size``, ``words`` of the part and ``position``, the words served before it."""
    named = targets.withColumnRenamed("source", "_source")
    queued = sizes.filter("size > 0").join(named, F.col("source").eqNullSafe(F.col("_source")))
    # The place's upper 53 bits as a fraction, times the number of ranges that the source needs.
    fraction = F.shiftrightunsigned("place", 11) / F.lit(float(1 << 53))
    celled = queued.withColumn("cell", F.floor(fraction * F.ceil(F.col("rows") / RANGE_ROWS)))
    inside = Window.partitionBy("no", "cell").orderBy("place", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = begins(celled, ["no"], "cell", "size", "before").withColumn(
        "start", F.col("before") + F.sum("size").over(inside) - F.col("size"))

    grain = F.greatest(F.floor(F.col("target") / PARTS), F.lit(1))
    passed = placed.withColumn("grain", grain).withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(passes - 1))))
    parts = passed.withColumn("at", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.col("grain"))))
    words = F.least(F.col("grain"), F.col("size") - F.col("at"))
    end = F.col("pass") * F.col("source_size") + F.col("start") + F.col("at") + words
    timed = parts.select(
        "no", "start", "doc_id", "size", "source_size", "target", "budget", words.alias("words"), end.alias("end"),
        (end / F.col("target")).alias("finish"), F.floor(end / F.col("target") * F.col("ranges")).alias("stretch"))
    served = Window.partitionBy("stretch").orderBy("finish", "no", "end").rowsBetween(Window.unboundedPreceding, 0)
    return begins(timed, [], "stretch", "words", "earlier").withColumn(
        "position", F.col("earlier") + F.sum("words").over(served) - F.col("words"))


def mix_documents(docs: DataFrame, weights: Sequence[float], passes: int = 3) -> DataFrame:
    """How many words of every document a mix takes that gives each source its share.

    The sources, by code point with null last, take the positive ``weights`` in turn. Returns one
    row per row of ``docs``: ``doc_id``, its ``size`` in words, its source's ``source_size`` and
    ``target``, and ``taken``, counted once per pass. The last part is cut to fit the budget.

    Null texts and texts without words have size 0 and give nothing. Documents without a source
    form a source of their own. Rows that repeat an id are documents of their own. Every run
    gives the same rows; which of several equal rows is taken more often is left open. An empty
    table gives an empty result. Needs ``doc_id``, ``source`` and ``text``; other columns are ignored.
    """
    sizes = staged(document_sizes(docs), "document-sizes")
    targets = staged(source_targets(sizes, repeating_weights(sizes, weights), passes), "source-targets")
    taken = F.greatest(F.lit(0), F.least(F.col("words"), F.col("budget") - F.col("position")))
    once = [F.first(c).alias(c) for c in ("doc_id", "size", "source_size", "target")]
    mixed = serve(sizes, targets, passes).groupBy("no", "start").agg(*once, F.sum(taken).alias("taken"))
    wordless = sizes.filter("size = 0").join(
        targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    columns = ["doc_id", "size", "source_size", "target"]
    return mixed.select(*columns, "taken").unionByName(wordless.select(*columns, F.lit(0).cast("long").alias("taken")))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """All documents mixed with their sources weighing 1, 2 and 3 in turn, each read three times at most."""
    return mix_documents(read_table(spark, root, "documents"), (1, 2, 3))
