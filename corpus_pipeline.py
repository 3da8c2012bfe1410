"""From raw documents to packed training windows.

Each stage takes the documents that its predecessor kept and returns those that stay, with the
same columns; the last one returns where every token lies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chartwise.llm import exact_dedup, packing, quality_rules, repeats, simhash
from chartwise.llm.tokens import tokenizer_path
from chartwise.session import staged
from chartwise.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the length, repetition and likelihood rules."""
    trusted = quality_rules.trusted_documents(read_table(spark, sf_dir, "labels"))
    return quality_rules.keep_good_documents(docs, trusted)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds, too."""
    return repeats.remove_repeats(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fill token windows with documents and their lexical neighbours."""
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality rules", keep_good),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("repeated passages", drop_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is written before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
