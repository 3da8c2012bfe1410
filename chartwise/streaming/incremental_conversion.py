"""The exam conversion kept current as clinical events arrive.

Three tables live in the working folder. The event store holds every row received, split by a hash
bucket of the visit. The index holds each row's event, parent and visit twice, once under the event
and once under the parent, split by a hash bucket of that id; it is narrow, and answers what an
event's parent or children are without a look at the events. The target is split by a hash bucket of
``csn``. Each micro-batch:

1. stores its rows and their index entries under its epoch;
2. finds the forms it can change: each new row may be a form, a section or a result, so its own id,
   its parent and its grandparent are candidates, if they lie in the look-back;
3. finds the visit serial numbers (csn) of those forms' visits, and every visit holding one of them;
4. follows the children of those visits' events to the buckets they are stored in, and converts the
   forms of these visits from those buckets alone;
5. rewrites the touched buckets of the target: recomputed groups replaced, vanished ones dropped,
   all others kept.

Only bucket numbers reach the caller, never ids. A batch that changes no form of the look-back ends
after step 2.

The target after the last batch equals the batch conversion over all rows received.  What a row
converts to depends on the run time, so a call with another ``as_of`` first builds a new target from
the event store.  A replayed batch overwrites its own epoch and recomputes the same groups, so
restarts neither lose nor repeat input; the streaming checkpoint records which files were taken.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StructField, StructType

from chartwise import config
from chartwise.functions import recode as rc
from chartwise.functions import temporal
from chartwise.functions.temporal import fmt
from chartwise.plans.conversion import OUTPUT_COLUMNS, convert_frames, live_csns
from chartwise.session import new_run_dir, staged
from chartwise.sources import crosswalk as cw
from chartwise.sources.tables import Tables
from chartwise.streaming.feeds import bucket_of, overwrite_partitions, path_exists, run_feed


OUTPUT_TYPES = [
    ("mrn", "string"), ("csn", "string"), ("result_datetime", "timestamp_ntz"),
    ("epic_exam_area", "string"), ("epic_data_element", "string"), ("epic_cui", "string"),
    ("epic_data_val", "string"),
]
TARGET = ", ".join(f"{c} {t}" for c, t in OUTPUT_TYPES) + ", _marker boolean, bucket int"
LINK_COLUMNS = ["event_id", "parent_event_id", "encntr_id", "event_end_dt_tm"]
RUNS = "as_of string, target string, started bigint"


class EventStore:
    """Received event rows by visit, with an index from events to their parents and children."""

    def __init__(self, spark: SparkSession, folder: str, n_buckets: int, schema: StructType):
        self.spark, self.n_buckets = spark, n_buckets
        self.events, self.index = f"{folder}/events", f"{folder}/event_index"
        links = [schema[c] for c in LINK_COLUMNS]
        stored = [StructField("epoch", LongType()), StructField("part", IntegerType())]
        key = [StructField("id", schema["event_id"].dataType), StructField("by_parent", BooleanType())]
        self.schemas = {self.events: StructType([*schema, *stored]), self.index: StructType([*links, *key, *stored])}

    def add(self, batch: DataFrame, epoch: int) -> None:
        """Store a batch; the same epoch again replaces it."""
        links = batch.select(*LINK_COLUMNS).distinct()
        by_event = links.withColumn("id", F.col("event_id")).withColumn("by_parent", F.lit(False))
        by_parent = links.withColumn("id", F.col("parent_event_id")).withColumn("by_parent", F.lit(True))
        self._write(by_event.unionByName(by_parent.filter("id IS NOT NULL")), "id", self.index, epoch)
        self._write(batch, "encntr_id", self.events, epoch)

    def _write(self, rows: DataFrame, key: str, path: str, epoch: int) -> None:
        # Rebalancing gives every bucket few files and splits the large ones.
        rows = rows.withColumn("part", bucket_of(key, self.n_buckets)).hint("rebalance", "part")
        overwrite_partitions(rows.withColumn("epoch", F.lit(epoch)), path, ["epoch", "part"])

    def _read(self, path: str) -> DataFrame:
        return self.spark.read.schema(self.schemas[path]).parquet(path)

    def _buckets(self, path: str, keys: DataFrame, key: str) -> DataFrame:
        """What ``path`` holds in the buckets of ``keys``; other files are not opened."""
        touched = keys.select(bucket_of(key, self.n_buckets).alias("part")).distinct().collect()
        return self._read(path).filter(F.col("part").isin([r["part"] for r in touched])).drop("epoch", "part")

    def links(self, ids: DataFrame, by_parent: bool) -> DataFrame:
        """Index entries of the events in ``ids`` (a column ``id``), or of their children."""
        found = self._buckets(self.index, ids, "id").filter(F.col("by_parent") == by_parent)
        # Index rows are narrow and many fall to one task: it keeps the ids and lets the index pass, sorting neither.
        return found.join(ids.hint("shuffle_hash"), "id", "left_semi")

    def everything(self) -> DataFrame:
        return self._read(self.events).drop("epoch", "part")

    def forms_changed(self, batch: DataFrame) -> DataFrame:
        """Ids of the events that a row of ``batch`` may stand under as a result, a section or itself."""
        parents = batch.select(F.col("parent_event_id").alias("id")).filter("id IS NOT NULL").distinct()
        above = self.links(parents, by_parent=False).select(F.col("parent_event_id").alias("id"))
        return batch.select(F.col("event_id").alias("id")).unionByName(parents).unionByName(
            above.filter("id IS NOT NULL")).distinct()

    def of_visits(self, visits: DataFrame) -> DataFrame:
        """The buckets that hold the events of ``visits`` and two levels of events below them.

        A child may belong to another visit than its parent, so its bucket is looked up.
        """
        own = self._buckets(self.events, visits, "encntr_id").join(visits, "encntr_id", "left_semi")
        below = staged(self.links(own.select(F.col("event_id").alias("id")).distinct(), by_parent=True), "children")
        last = self.links(below.select(F.col("event_id").alias("id")).distinct(), by_parent=True)
        holders = visits.select("encntr_id").unionByName(below.select("encntr_id")).unionByName(last.select("encntr_id"))
        return self._buckets(self.events, holders, "encntr_id")


def active_target(spark: SparkSession, work_dir: str, as_of) -> str | None:
    """The folder of the last call's target, if that call had the same run time."""
    if not path_exists(spark, f"{work_dir}/runs"):
        return None
    last = spark.read.schema(RUNS).parquet(f"{work_dir}/runs").orderBy(F.desc("started")).first()
    return last["target"] if last and last["as_of"] == fmt(as_of) else None


def maintain_exam_conversion(spark: SparkSession, feed_dir: str, root: str, as_of=None,
                             work_dir: str | None = None, n_buckets: int = 64,
                             max_files_per_trigger: int | None = 1) -> DataFrame:
    """Keep a table under ``work_dir`` equal to the exam conversion of every event row received.

    ``feed_dir`` receives clinical event files; person, alias and crosswalk
    tables are read from ``root``.  Rejected crosswalk lines are written to
    ``work_dir/crosswalk_rejects``.  Returns the target table.

    ``n_buckets`` says how finely the stored tables are split. It must stay the same for a
    ``work_dir``; choose it so that an ordinary batch falls into a small part of them.
    """
    as_of = temporal.resolve_as_of(spark, as_of)
    work_dir = work_dir or new_run_dir(spark, "incremental-exam")
    store = EventStore(spark, work_dir, n_buckets, spark.read.parquet(feed_dir).schema)
    t = Tables(spark, root)
    lines = t.code_map_csv
    cw.crosswalk_rejects(lines, config.EXAM_MAP).write.mode("overwrite").parquet(
        f"{work_dir}/crosswalk_rejects"
    )
    csn_table = live_csns(t.encntr_alias, as_of).select("encntr_id", F.col("alias").alias("csn"))

    form_from = temporal.ts_lit(temporal.days_before(as_of, config.EXAM_DAYS))

    def converted(events: DataFrame, visits: DataFrame | None = None) -> DataFrame:
        rows = convert_frames(
            events, t.person, t.person_alias, t.encntr_alias, lines, config.EXAM_MAP,
            rc.exam_rules(), as_of, config.EXAM_DAYS, visits=visits)
        return rows.withColumn("bucket", bucket_of("csn", n_buckets))

    target = active_target(spark, work_dir, as_of)
    if target is None:
        target = f"{work_dir}/targets/{uuid.uuid4().hex}"
        if path_exists(spark, store.events):
            everything = converted(store.everything()).withColumn("_marker", F.lit(False))
            overwrite_partitions(everything, target, ["bucket"])
        started = spark.createDataFrame([(fmt(as_of), target, time.time_ns())], RUNS)
        started.write.mode("append").parquet(f"{work_dir}/runs")

    def process(batch: DataFrame, epoch: int) -> None:
        if batch.isEmpty():
            return
        store.add(batch, epoch)
        forms = store.links(store.forms_changed(batch), by_parent=False).filter(F.col("event_end_dt_tm") >= form_from)
        csns = staged(csn_table.join(forms, "encntr_id", "left_semi").select("csn").distinct(), "changed-visits")
        if csns.isEmpty():
            return
        visits = staged(csn_table.join(csns, "csn", "left_semi").select("encntr_id").distinct(), "changed-visits")
        fresh = converted(store.of_visits(visits), visits).join(csns, "csn", "left_semi")
        touched = csns.select(bucket_of("csn", n_buckets).alias("bucket")).distinct()
        merged = fresh
        if path_exists(spark, target):
            old = spark.read.schema(TARGET).parquet(target).join(F.broadcast(touched), "bucket", "left_semi")
            kept = old.filter(~F.col("_marker")).join(csns, "csn", "left_anti")
            merged = kept.select(*OUTPUT_COLUMNS, "bucket").unionByName(fresh.select(*OUTPUT_COLUMNS, "bucket"))
        # One marker row per touched bucket keeps a bucket whose groups all
        # vanished in the rewrite, so its old content is replaced, not kept.
        markers = touched.select(
            *[F.lit(None).cast(t_).alias(c) for c, t_ in OUTPUT_TYPES], "bucket"
        ).withColumn("_marker", F.lit(True))
        rows = merged.select(*OUTPUT_COLUMNS, "bucket").withColumn("_marker", F.lit(False))
        staging = f"{work_dir}/staging/epoch={epoch}"
        rows.unionByName(markers).write.mode("overwrite").parquet(staging)
        overwrite_partitions(spark.read.parquet(staging), target, ["bucket"])

    run_feed(spark, feed_dir, f"{work_dir}/checkpoint", process, max_files_per_trigger)
    if not path_exists(spark, target):
        return spark.createDataFrame([], ", ".join(f"{c} {t_}" for c, t_ in OUTPUT_TYPES))
    return spark.read.schema(TARGET).parquet(target).filter(~F.col("_marker")).select(*OUTPUT_COLUMNS)
