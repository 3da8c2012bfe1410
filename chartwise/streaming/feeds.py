"""Running a folder of arriving Parquet files through an idempotent batch function.

The jobs here have no Delta-style table format to merge into, so each one
keeps its tables as Parquet folders partitioned so that one micro-batch
rewrites only the partitions it touches (dynamic partition overwrite).
Every write a batch makes is keyed by the batch's epoch or is a pure
function of stored data, so a batch replayed after a failure rewrites the
same partitions with the same rows: the streaming checkpoint plus these
writes give exactly-once results.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def run_feed(
    spark: SparkSession,
    feed_dir: str,
    checkpoint_dir: str,
    process: Callable[[DataFrame, int], None],
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every file now in ``feed_dir`` (and nothing twice), then stop.

    Progress is recorded in ``checkpoint_dir``; calling again later picks up
    only files that arrived since.
    """
    schema = spark.read.parquet(feed_dir).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(feed_dir)
    query = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def overwrite_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> None:
    """Replace exactly the partitions present in ``df`` under ``path``."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def bucket_of(col: str, n_buckets: int):
    """Stable hash bucket of a key column, for partitioning upsert tables."""
    return F.pmod(F.xxhash64(F.col(col)), F.lit(n_buckets)).cast("int")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the cluster's file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)
