"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Every shard owns many points of a ring. A document hashes to a place on the ring and belongs to
the shard whose point comes next. A shard takes no more than its load bound; what overflows
continues clockwise to the next shard with room.

The ring is cut into ``ARCS`` equal arcs. Spark counts the documents of each arc; the walk
around the ring then runs over these counts, a table of fixed size, and yields for each arc how
many of its documents go to which shard. Documents take their shard from that plan by their
rank within the arc, so no task sees more than its own arcs.
"""

from __future__ import annotations

import bisect

import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartwise.sources.tables import read_table

ARCS = 1 << 15


def ring_points(shards: int, virtual_nodes: int) -> tuple[list[int], list[int]]:
    """Arcs at which the shards' virtual nodes lie, in ring order, and their shards."""
    points = sorted(
        (xxhash.xxh64_intdigest(f"{shard}/{node}") % ARCS, shard)
        for shard in range(shards) for node in range(virtual_nodes)
    )
    return [p for p, _ in points], [s for _, s in points]


def plan_ring(counts: dict[int, int], shards: int, virtual_nodes: int, slack: float) -> list[tuple]:
    """Rows (arc, first rank, end rank, shard, first slot) that place every document.

    With ``slack`` 0 the bounds are the exact even shares, so loads differ by one at most;
    otherwise every shard may take ``slack`` more than its share.
    """
    total = sum(counts.values())
    if slack:
        room = [int(total * (1 + slack) / shards) + 1] * shards
    else:
        room = [total // shards + (s < total % shards) for s in range(shards)]
    places, owners = ring_points(shards, virtual_nodes)
    filled, plan = [0] * shards, []
    for arc in sorted(counts):
        at, rank, left = bisect.bisect_left(places, arc), 0, counts[arc]
        while left:
            shard = owners[at % len(owners)]
            take = min(left, room[shard] - filled[shard])
            if take:
                plan.append((arc, rank, rank + take, shard, filled[shard]))
                filled[shard] += take
                rank, left = rank + take, left - take
            at += 1
    return plan


def assign_shards(docs: DataFrame, shards: int, virtual_nodes: int = 256, slack: float = 0.0) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for every row of ``docs``.

    ``size`` is the text's UTF-8 length plus one, ``slot`` counts from 0 in each shard without
    gaps. Null texts count as empty; a null id is a key like any other. Repeated rows are placed
    one by one. Needs ``doc_id`` and ``text``; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64("doc_id").alias("_place"),
    ).withColumn("_arc", F.pmod("_place", F.lit(ARCS)).cast("int"))
    arcs = docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(ARCS)).cast("int").alias("arc")).groupBy("arc").count()
    plan = docs.sparkSession.createDataFrame(
        plan_ring({r["arc"]: r["count"] for r in arcs.collect()}, shards, virtual_nodes, slack),
        "_at int, _from long, _to long, shard int, _slot long",
    )
    order = Window.partitionBy("_arc").orderBy("_place", "doc_id", "text_crc32", "size")
    ranked = rows.withColumn("_rank", F.row_number().over(order) - 1)
    # The plan holds at most one row per arc and one per shard that fills up.
    placed = ranked.join(F.broadcast(plan), (F.col("_arc") == F.col("_at")) & (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to")))
    return placed.select(
        "doc_id", "size", "text_crc32", "shard", (F.col("_slot") + F.col("_rank") - F.col("_from")).alias("slot"),
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 8 shards whose row counts differ by one at most."""
    placed = assign_shards(read_table(spark, root, "documents"), shards=8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
