"""SimHash near-duplicates, found through bit counts of fingerprint segments.

A 64-bit fingerprint becomes a point: the number of set bits in each of its 32 two-bit segments.
Two fingerprints that differ in d bits lie within Manhattan distance d of each other, so a range
join on the points misses no pair. Its grid follows from that bound: the coordinates are dealt to
``distance + 3`` groups, and points within the distance agree on all coordinates of at least three
groups. Each choice of three groups is one grid, and points in one of its cells are candidates.
The Manhattan distance drops most of them before the bits themselves are compared.

Equal fingerprints are merged before the join, and a cell passes on who is connected, not pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.llm.exact_dedup import chosen_rows
from chartwise.llm.texts import bound_batches, texts
from chartwise.operators.components import connected_components
from chartwise.session import staged
from chartwise.sources.tables import read_table

WORDS = 3
DISTANCE = 3
SEED = 42
LOW_BITS = 0x5555555555555555
# Cells up to this size compare all their members at once.
SMALL_CELL = 48
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str, words: int = WORDS) -> int:
    """SimHash of a text's word shingles; a bit is set if more than half of their hashes set it."""
    found = text.encode().lower().split()
    if not found:
        return 0
    whole = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    last = ends[words - 1:].tolist() or [len(whole)]
    first = [0, *(ends[:len(last) - 1] + 1).tolist()]
    shingles = [whole[a:b] for a, b in zip(first, last)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(shingles))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), HASHES_AT_ONCE):
        block = hashes[at:at + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed integer, for every row."""

    @F.arrow_udf("bigint")
    def bits(column: pa.Array) -> pa.Array:
        return pa.array([fingerprint(text, words) for text in texts(column)], pa.int64())

    return docs.select("doc_id", bits("text").alias("bits"))


def segment_counts(bits: np.ndarray) -> np.ndarray:
    """Set bits of each two-bit segment in unary (00, 01, 11), so XOR counts Manhattan distance."""
    low = np.uint64(LOW_BITS)
    high = bits >> np.uint64(1)
    return ((bits | high) & low) | ((bits & high & low) << np.uint64(1))


def grids(distance: int) -> list[int]:
    """Masks of the coordinates that each grid compares, as signed integers."""
    groups = [sum(3 << 2 * s for s in range(g, 32, distance + 3)) for g in range(distance + 3)]
    masks = [sum(chosen) for chosen in combinations(groups, 3)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def cells(found: DataFrame, distance: int) -> DataFrame:
    """``bits`` with every grid cell (``grid``, ``cell``) that its point lies in."""
    bits, low = F.col("bits"), F.lit(LOW_BITS)
    high = F.shiftrightunsigned(bits, 1)
    point = bits.bitwiseOR(high).bitwiseAND(low).bitwiseOR(
        F.shiftleft(bits.bitwiseAND(high).bitwiseAND(low), 1))
    places: list[Column] = [
        F.struct(F.lit(i).alias("grid"), F.col("point").bitwiseAND(F.lit(mask)).alias("cell"))
        for i, mask in enumerate(grids(distance))
    ]
    return found.select("bits", point.alias("point")).select(
        "bits", F.explode(F.array(*places)).alias("place")).select("bits", "place.*")


def merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest reachable label of every place once places ``a`` and ``b`` are linked.

    A label is the place of its group's smallest member.
    """
    while True:
        before = labels.copy()
        one, other = labels[a], labels[b]
        np.minimum.at(labels, one, other)
        np.minimum.at(labels, other, one)
        labels = labels[labels]
        if (labels == before).all():
            return labels


def near(a: np.ndarray, b: np.ndarray, distance: int) -> np.ndarray:
    """Which pairs lie within ``distance`` bits: by the lower bound first, then exactly."""
    close = np.bitwise_count(segment_counts(a) ^ segment_counts(b)) <= distance
    return close & (np.bitwise_count(a ^ b) <= distance)


def link_large_cell(bits: np.ndarray, distance: int) -> np.ndarray:
    """Labels of the connected members of one cell; ``bits`` is sorted and without repeats.

    One-bit neighbours are looked up first, which joins most of a dense group. Any link that is
    still missing has an end outside the largest part, so only those members are compared, each
    with all others or, in very large cells, with all values within ``distance`` bits.
    """
    n = len(bits)
    labels, places = np.arange(n), np.arange(n)

    def look_up(rows: np.ndarray, mask: int) -> None:
        nonlocal labels
        wanted = bits[rows] ^ np.uint64(mask)
        at = np.minimum(np.searchsorted(bits, wanted), n - 1)
        hit = bits[at] == wanted
        labels = merge(labels, rows[hit], at[hit]) if hit.any() else labels

    for bit in range(64):
        look_up(places, 1 << bit)
    outside = np.flatnonzero(labels != np.bincount(labels).argmax())
    masks = sum(1 for k in range(1, distance + 1) for _ in combinations(range(64), k))
    if n > masks:
        for k in range(2, distance + 1):
            for flipped in combinations(range(64), k):
                look_up(outside, sum(1 << b for b in flipped))
        return labels
    for row in outside:
        hit = np.flatnonzero(near(bits[row], bits, distance))
        if (labels[hit] != labels[row]).any():
            labels = merge(labels, np.full(len(hit), row), hit)
    return labels


def link_cells(bits: np.ndarray, starts: np.ndarray, distance: int) -> np.ndarray:
    """Labels of connected members for whole cells that lie one behind the other."""
    labels = np.arange(len(bits))
    sizes = np.diff(np.append(starts, len(bits)))
    for start, size in zip(starts[sizes > SMALL_CELL], sizes[sizes > SMALL_CELL]):
        labels[start:start + size] = start + link_large_cell(bits[start:start + size], distance)
    small = sizes <= SMALL_CELL
    left = np.repeat(np.where(small, starts + sizes, 0), sizes) - np.arange(len(bits))
    for step in range(1, int(sizes[small].max(initial=1))):
        a = np.flatnonzero(left > step)
        a = a[near(bits[a], bits[a + step], distance)]
        if len(a):
            labels = merge(labels, a, a + step)
    return labels


def linked(found: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """(``node``, ``key``) rows: fingerprints with the same key are connected.

    ``found`` holds distinct ``bits``. Fingerprints without a neighbour don't appear.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["grid", "cell", "bits"]
        rest = [np.zeros(0, np.int64)] * 3
        for batch in chain(batches, [None]):  # None: the end
            columns = rest if batch is None else [
                np.concatenate([r, batch[name].to_numpy().astype(np.int64)]) for r, name in zip(rest, names)]
            grid, cell, bits = columns
            if not len(bits):
                continue
            starts = np.flatnonzero(np.append(True, (np.diff(grid) != 0) | (np.diff(cell) != 0)))
            end = len(bits) if batch is None else starts[-1]  # the last cell may go on
            rest = [c[end:] for c in columns]
            if not end:
                continue
            members = bits[:end].view(np.uint64)
            labels = link_cells(members, starts[starts < end], distance)
            alone = np.bincount(labels, minlength=end)[labels] == 1
            yield pa.RecordBatch.from_arrays([pa.array(bits[:end][~alone]), pa.array(bits[labels[~alone]])], ["node", "key"])

    dealt = cells(found, distance).repartition("grid", "cell")
    # Unsigned order, as the members of a cell are searched.
    order = F.col("bits").bitwiseXOR(F.lit(-(1 << 63)))
    return dealt.sortWithinPartitions("grid", "cell", order).mapInArrow(join, "node bigint, key bigint").distinct()


def near_duplicates(docs: DataFrame, words: int = WORDS, distance: int = DISTANCE) -> DataFrame:
    """``doc_id``, ``bits`` and ``component_id`` for every row of ``docs``.

    Fingerprints link if they differ in at most ``distance`` bits; the component's id is the
    smallest document id that links lead to. Null, empty and blank texts have fingerprint 0 and
    link like any other. Repeated rows give equal rows; null ids never name a component unless it
    has no other. Needs ``doc_id`` and ``text``; other columns are ignored.
    """
    bound_batches(docs.sparkSession)
    rows = staged(fingerprints(docs, words), "fingerprints")
    known = staged(rows.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(linked(known.select("bits"), distance)).select(
        F.col("node").alias("bits"), "component")
    marked = known.join(groups, "bits", "left").withColumn("component", F.coalesce("component", "bits"))
    least = marked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = staged(marked.join(least, "component").select("bits", "component_id"), "components")
    return rows.join(named, "bits").select("doc_id", "bits", "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = WORDS, distance: int = DISTANCE) -> DataFrame:
    """``docs`` with all columns, one row of each group of near-duplicates, also where ids repeat."""
    mark = F.xxhash64(docs["text"])
    # With the text's hash, an id that stands for several texts names each of their groups apart.
    key = F.struct(docs["doc_id"].isNull().alias("no_id"), docs["doc_id"], mark.alias("mark"))
    found = near_duplicates(docs.select(key.alias("doc_id"), "text"), words, distance)
    groups = found.groupBy("component_id").agg(F.count("*").alias("group_size"))
    winners = groups.select(F.col("component_id.doc_id").alias("keep_id"), "component_id.mark", "group_size")
    return chosen_rows(docs, mark, winners)


def near_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
