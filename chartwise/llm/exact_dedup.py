"""Exact deduplication of texts that are equal once ASCII white space is removed.

Copies are combined in three steps, each grouping by digest *and* full normalised text, so two
texts that share a digest never meet:

1. every task combines the copies it reads (partial aggregation);
2. the rest is merged per digest, text and salt, so the copies of one very common text are
   spread over ``salts`` groups;
3. the winners of the salts are combined per digest and text.

What remains is one small row per distinct text. Documents find theirs by digest. Digests that
several distinct texts share are settled by comparing the texts themselves.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.session import staged
from chartwise.sources.tables import read_table

SPACES = " \t\n\x0b\x0c\r"


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def normalised(text: Column) -> Column:
    """``text`` without ASCII white space; null counts as empty."""
    out = F.coalesce(text, F.lit(""))
    for space in SPACES:
        out = F.replace(out, F.lit(space), F.lit(""))
    return out


def text_winners(docs: DataFrame, digest: Callable[[Column], Column] = sha256, salts: int = 16) -> DataFrame:
    """One row per distinct normalised text: ``digest``, ``norm``, ``keep_id``, ``group_size``.

    The row with the most code points in its original text stays, then the one with the smallest
    id; null ids come last.
    """
    rank = F.struct(
        (-F.char_length(F.coalesce("text", F.lit("")))).alias("shorter"),
        F.col("doc_id").isNull().alias("no_id"),
        "doc_id",
    )
    rows = docs.select(
        normalised(F.col("text")).alias("norm"), rank.alias("rank"),
        F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"),
    ).withColumn("digest", digest(F.col("norm")))
    salted = rows.groupBy("digest", "norm", "salt").agg(F.min("rank").alias("rank"), F.count("*").alias("n"))
    merged = salted.groupBy("digest", "norm").agg(F.min("rank").alias("rank"), F.sum("n").alias("n"))
    return merged.select("digest", "norm", F.col("rank.doc_id").alias("keep_id"), F.col("n").alias("group_size"))


def exact_duplicates(docs: DataFrame, digest: Callable[[Column], Column] = sha256, salts: int = 16) -> DataFrame:
    """Every row's ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` of its normalised text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Null, empty and all-blank
    texts are copies of each other. Rows that repeat a document id each get a row, and share one
    verdict if their texts are equal. An empty table gives an empty result.
    """
    winners = text_winners(docs, digest, salts)
    one = staged(
        winners.groupBy("digest").agg(
            F.count("*").alias("texts"), F.min("keep_id").alias("keep_id"), F.min("group_size").alias("group_size"),
        ),
        "distinct-texts",
    )
    norm = normalised(F.col("text"))
    rows = docs.select("doc_id", digest(norm).alias("digest"))
    found = rows.join(one.filter("texts = 1").drop("texts"), "digest")
    shared = one.filter("texts > 1").select("digest")
    if not shared.isEmpty():
        full = docs.select("doc_id", norm.alias("norm"), digest(norm).alias("digest"))
        found = found.unionByName(
            full.join(shared, "digest", "left_semi").join(winners, ["digest", "norm"]).drop("norm")
        )
    return found.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest",
    )


def chosen_rows(docs: DataFrame, mark: Column, winners: DataFrame) -> DataFrame:
    """One row of ``docs``, with all columns, for every row of ``winners``.

    A winner is named by ``keep_id`` and the ``mark`` of its text; ``group_size`` counts the rows it
    stands for. If several rows of a group have the winner's id and mark, the one with the longest
    text stays; a hash of all columns settles ties. Copies within a task are combined there.
    """
    winners = staged(winners.select("keep_id", "mark", "group_size"), "winners")
    # Written on its own, so that Spark knows how small it is.
    several = staged(winners.filter("group_size > 1"), "winners-of-several")

    def named(by: DataFrame) -> DataFrame:
        return docs.join(by, docs["doc_id"].eqNullSafe(by["keep_id"]) & (mark == by["mark"]), "left_semi")

    row = F.struct(*[docs[c] for c in docs.columns])
    rank = F.struct(-F.char_length(F.coalesce(docs["text"], F.lit(""))), F.xxhash64(row.cast("string")))
    one = named(several).groupBy(docs["doc_id"], mark.alias("mark")).agg(F.min_by(row, rank).alias("row"))
    return named(winners.filter("group_size = 1")).unionByName(one.select("row.*"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns, one row of each group of equal texts, also where ids repeat.

    Null, empty and blank texts are one group; null ids come last. An empty table stays empty.
    """
    winners = text_winners(docs.select("doc_id", "text")).withColumnRenamed("digest", "mark")
    return chosen_rows(docs, sha256(normalised(docs["text"])), winners)


def exact_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Which row of each group of equal documents stays, for every document."""
    found = exact_duplicates(read_table(spark, root, "documents"))
    return found.withColumnRenamed("digest", "text_sha256")
