"""Named tables under a data folder, one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan table ``name`` under ``root``.

    The scan is lazy: later ``select`` and ``filter`` calls are pushed into
    the Parquet reader (column pruning, row-group skipping on min/max).
    """
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Attribute access to the tables of one data folder: ``Tables(spark, root).person``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
