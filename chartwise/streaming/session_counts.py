"""Per-user daily session counts maintained from the session feed.

State: every received session row, stored partitioned by (day, epoch).  A
batch writes its own rows under its epoch, then recomputes the counts of the
days it touched from the stored rows and overwrites those day partitions of
the counts table.  Late rows land in their own day and re-delivered copies
share a ``session_id``, so distinct counting over the store counts each
session once however late or often it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.session import new_run_dir
from chartwise.streaming.feeds import overwrite_partitions, run_feed


def _counts(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("user_id").isNotNull()).groupBy("user_id", "day").agg(
        F.count_distinct("session_id").alias("n_sessions"),
        F.min("create_dttm").alias("first_start"),
        F.max("create_dttm").alias("last_start"),
    )


def maintain_session_counts(spark: SparkSession, feed_dir: str, work_dir: str | None = None,
                            max_files_per_trigger: int | None = 1) -> DataFrame:
    """Run the feed in ``feed_dir`` into ``work_dir/counts``; returns the counts table."""
    work_dir = work_dir or new_run_dir(spark, "session-counts")
    store, counts = f"{work_dir}/sessions", f"{work_dir}/counts"

    def process(batch: DataFrame, epoch: int) -> None:
        rows = batch.select(
            "session_id", "user_id", "create_dttm", F.to_date("create_dttm").alias("day")
        ).withColumn("epoch", F.lit(epoch))
        overwrite_partitions(rows, store, ["day", "epoch"])
        touched = rows.select("day").distinct()
        stored = spark.read.parquet(store).join(F.broadcast(touched), "day", "left_semi")
        fresh = _counts(stored)
        overwrite_partitions(fresh, counts, ["day"])

    run_feed(spark, feed_dir, f"{work_dir}/checkpoint", process, max_files_per_trigger)
    return spark.read.parquet(counts).select(
        "user_id", F.col("day").cast("date").alias("day"), "n_sessions", "first_start", "last_start"
    )


STREAM_SESSION_COUNTS_SQL = """
SELECT user_id, CAST(create_dttm AS DATE) AS day, count(DISTINCT session_id) AS n_sessions,
       min(create_dttm) AS first_start, max(create_dttm) AS last_start
FROM connect_session WHERE user_id IS NOT NULL
GROUP BY 1, 2"""
