"""Current version of each clinical event, maintained as corrected and late rows arrive.

The target table is partitioned by a hash bucket of ``event_id``.  A batch
joins the stored rows of the buckets it touches, keeps the best row per
event, stages these buckets under its epoch and then overwrites them.
"Best" is a maximum (validity end, then arrival time, then row id), so
merging is idempotent and a replayed batch changes nothing.

Rows are sorted only after a shuffle, whose partitions stay small however
large the table or a batch is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartwise.session import new_run_dir
from chartwise.streaming.feeds import bucket_of, overwrite_partitions, path_exists, run_feed

VERSION_COLUMNS = [
    "event_id", "clinical_event_id", "parent_event_id", "person_id", "encntr_id", "event_cd",
    "event_title_text", "result_val", "result_status_cd", "verified_dt_tm", "valid_until_dt_tm",
    "updt_dt_tm",
]


def best_versions(rows: DataFrame) -> DataFrame:
    """One row per event: greatest validity end (NULL lowest), then arrival, then row id."""
    w = Window.partitionBy("event_id").orderBy(
        F.col("valid_until_dt_tm").desc_nulls_last(), F.col("updt_dt_tm").desc_nulls_last(),
        F.col("clinical_event_id").desc_nulls_last(),
    )
    # Without the shuffle up front, Spark also sorts whole input splits before it brings events together.
    together = rows.repartition("event_id")
    return together.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def maintain_event_versions(spark: SparkSession, feed_dir: str, work_dir: str | None = None,
                            n_buckets: int = 64, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Run the event feed in ``feed_dir`` into ``work_dir/current``; returns the table."""
    work_dir = work_dir or new_run_dir(spark, "event-versions")
    target = f"{work_dir}/current"

    def process(batch: DataFrame, epoch: int) -> None:
        rows = batch.select(*VERSION_COLUMNS).withColumn("bucket", bucket_of("event_id", n_buckets))
        if path_exists(spark, target):
            touched = rows.select("bucket").distinct()
            old = spark.read.parquet(target).join(F.broadcast(touched), "bucket", "left_semi")
            rows = old.select(*VERSION_COLUMNS, "bucket").unionByName(rows)
        staging = f"{work_dir}/staging/epoch={epoch}"
        best_versions(rows).write.mode("overwrite").parquet(staging)
        # Rebalancing gives every bucket few files and splits the large ones.
        overwrite_partitions(spark.read.parquet(staging).hint("rebalance", "bucket"), target, ["bucket"])

    run_feed(spark, feed_dir, f"{work_dir}/checkpoint", process, max_files_per_trigger)
    return spark.read.parquet(target).select(*VERSION_COLUMNS)


STREAM_CURRENT_EVENT_VERSIONS_SQL = """
SELECT event_id, clinical_event_id, parent_event_id, person_id, encntr_id, event_cd, event_title_text,
       result_val, result_status_cd, verified_dt_tm, valid_until_dt_tm, updt_dt_tm
FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY valid_until_dt_tm DESC NULLS LAST,
                               updt_dt_tm DESC NULLS LAST, clinical_event_id DESC) AS rn
  FROM clinical_event
) WHERE rn = 1"""
