"""Data-quality checks on the clinical event feed and the patient and visit identifiers.

These answer why conversions lose or multiply rows: orphans the tree
flattening drops, re-delivered copies, corrections, late verification,
patients and visits without exactly one identifier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise import config
from chartwise.functions import packed, temporal
from chartwise.functions.temporal import month_start, ts_lit
from chartwise.operators.hierarchy import resolve_roots
from chartwise.operators.joins import anti_join
from chartwise.operators.merge import sorted_text
from chartwise.plans.conversion import live_csns, live_mrns
from chartwise.session import new_run_dir, shared_dir
from chartwise.sources.tables import Tables

EVENT_COLUMNS = [
    "clinical_event_id", "event_id", "parent_event_id", "person_id", "encntr_id", "event_cd",
    "event_title_text", "result_val", "result_status_cd", "event_end_dt_tm", "verified_dt_tm",
    "valid_until_dt_tm", "updt_dt_tm",
]


def orphan_events(spark: SparkSession, root: str) -> DataFrame:
    """Event rows whose parent event never arrived (any status or validity)."""
    ce = Tables(spark, root).clinical_event
    known = ce.select(F.col("event_id").alias("parent_event_id")).distinct()
    cols = ["clinical_event_id", "event_id", "parent_event_id", "event_title_text", "updt_dt_tm"]
    rows = ce.filter(F.col("parent_event_id").isNotNull()).select(*cols)
    return anti_join(rows, known, "parent_event_id").select(*cols).distinct()


def duplicate_event_rows(spark: SparkSession, root: str) -> DataFrame:
    """Row ids delivered more than once, with the number of copies and whether all are identical."""
    ce = Tables(spark, root).clinical_event
    whole = F.struct(*[F.col(c) for c in EVENT_COLUMNS])
    return ce.groupBy("clinical_event_id").agg(
        F.count(F.lit(1)).alias("n_copies"),
        (F.count_distinct(whole) == 1).alias("identical"),
    ).filter(F.col("n_copies") >= 2)


def dedupe_clinical_events(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the event table with re-delivered copies removed; report the copies removed.

    Copies of one ``clinical_event_id`` are identical, so whole-row
    ``distinct`` keeps exactly one per id; versions of an event (other ids)
    all stay.  The cleaned table goes to ``out_dir/clinical_event`` and a
    one-row report (input rows, output rows, copies removed) to
    ``out_dir/dedupe_report``.  Returns the cleaned table, read back.
    """
    out_dir = out_dir or new_run_dir(spark, "dedupe-events")
    ce = Tables(spark, root).clinical_event
    ce.select(*EVENT_COLUMNS).distinct().write.mode("errorifexists").parquet(f"{out_dir}/clinical_event")
    cleaned = spark.read.parquet(f"{out_dir}/clinical_event")
    _dedupe_report(ce, cleaned).write.mode("errorifexists").parquet(f"{out_dir}/dedupe_report")
    return cleaned


def _dedupe_report(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    counts = raw.select(F.lit(1).alias("_in"), F.lit(0).alias("_out")).unionByName(
        cleaned.select(F.lit(0).alias("_in"), F.lit(1).alias("_out"))
    ).agg(F.sum("_in").alias("n_input"), F.sum("_out").alias("n_output"))
    return counts.select(
        F.col("n_input").cast("bigint"), F.col("n_output").cast("bigint"),
        (F.col("n_input") - F.col("n_output")).cast("bigint").alias("copies_removed"),
    )


def event_correction_history(spark: SparkSession, root: str) -> DataFrame:
    """Events charted more than once: version count, first and latest value and status."""
    ce = Tables(spark, root).clinical_event
    versions = ce.select(
        "clinical_event_id", "event_id", "result_val", "result_status_cd", "valid_until_dt_tm"
    ).distinct()
    key = F.struct(
        F.col("valid_until_dt_tm").isNull().alias("n"), F.col("valid_until_dt_tm").alias("v"),
        F.col("clinical_event_id").alias("id"),
    )
    hist = versions.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.min_by("result_val", key).alias("first_val"),
        F.max_by("result_val", key).alias("last_val"),
        F.max_by("result_status_cd", key).alias("last_status"),
    ).filter(F.col("n_versions") >= 2)
    return hist.withColumn("changed", ~F.col("first_val").eqNullSafe(F.col("last_val")))


def late_charting(spark: SparkSession, root: str, late_days: int = 7) -> DataFrame:
    """Monthly share of results verified more than ``late_days`` days after the exam."""
    ce = Tables(spark, root).clinical_event
    rows = ce.filter(F.col("result_val").isNotNull()).select(
        "clinical_event_id", "event_end_dt_tm", "verified_dt_tm"
    ).distinct()
    late = F.col("verified_dt_tm") > F.timestamp_add("DAY", F.lit(late_days), F.col("event_end_dt_tm"))
    return rows.groupBy(month_start("event_end_dt_tm").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(late, 1)).alias("n_late"),
    ).withColumn("late_share", F.col("n_late") / F.col("n_rows"))


def form_volume_by_month(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Monthly current, accepted forms per form title and distinct patients."""
    as_of = temporal.resolve_as_of(spark, as_of)
    ce = Tables(spark, root).clinical_event
    forms = ce.filter(
        (F.col("parent_event_id") == F.col("event_id"))
        & temporal.current_rows(F.col("valid_until_dt_tm"), F.col("result_status_cd"), as_of)
    )
    return forms.groupBy("event_title_text", month_start("event_end_dt_tm").alias("month")).agg(
        F.count_distinct("event_id").alias("n_forms"),
        F.count_distinct("person_id").alias("n_patients"),
    )


DEFAULT_DICTIONARY_COLUMNS = ("event_title_text", "event_cd", "result_status_cd")


def distinct_pairs(df: DataFrame, cols) -> DataFrame:
    """Distinct (column, value-as-text) pairs over ``cols``; NULL cells skipped."""
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols
    ])).alias("cell")
    return df.select(cells).select("cell.*").filter(F.col("value").isNotNull()).distinct()


def distinct_cell_values(spark: SparkSession, root: str, cols=DEFAULT_DICTIONARY_COLUMNS) -> DataFrame:
    """Data dictionary of charted titles, codes and statuses: distinct (column, value) pairs."""
    return distinct_pairs(Tables(spark, root).clinical_event, list(cols))


PACKED_TITLES = ("Tonometry Time of Day",)
PACKED_TITLE_PREFIX = "Vision Correction Expiration Date"


def validate_packed_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Packed date-time values decoded to timestamps and display text, invalid ones flagged."""
    ce = Tables(spark, root).clinical_event
    rows = ce.filter(
        F.col("event_title_text").isin(*PACKED_TITLES) | F.col("event_title_text").startswith(PACKED_TITLE_PREFIX)
    )
    ts = packed.packed_timestamp(F.col("result_val"))
    return rows.select(
        "clinical_event_id", "event_title_text", F.col("result_val").alias("packed"),
        ts.alias("result_ts"),
    ).select(
        "*", packed.display_timestamp(F.col("result_ts")).alias("result_text"),
        F.col("result_ts").isNotNull().alias("valid"),
    )


def event_parent_edges(events: DataFrame) -> DataFrame:
    """One row per event id with its parent: the smallest known parent id that is not itself."""
    ids = events.select(F.col("event_id").alias("node")).distinct()
    cand = events.filter(
        F.col("parent_event_id").isNotNull() & (F.col("parent_event_id") != F.col("event_id"))
    ).select(F.col("event_id").alias("node"), F.col("parent_event_id").alias("parent"))
    known = ids.select(F.col("node").alias("parent"))
    parents = cand.join(known, "parent", "left_semi").groupBy("node").agg(F.min("parent").alias("parent"))
    return ids.join(parents, "node", "left")


def event_tree_roots(spark: SparkSession, root: str) -> DataFrame:
    """Every event resolved to the root of its parent chain at any depth; cycles flagged."""
    edges = event_parent_edges(Tables(spark, root).clinical_event)
    shared_dir(spark)
    resolved = resolve_roots(edges)
    return resolved.select(
        F.col("node").alias("event_id"), F.col("root").alias("root_event_id"), "depth", "in_cycle"
    )


def patient_mrn_conflicts(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Patients without exactly one live hospital record number at the run time."""
    as_of = temporal.resolve_as_of(spark, as_of)
    t = Tables(spark, root)
    live = live_mrns(t.person_alias, as_of).groupBy("person_id").agg(
        F.count(F.lit(1)).alias("n_live"), sorted_text("alias", ", ").alias("mrns")
    )
    rows = t.person.select("person_id").join(live, "person_id", "left")
    return rows.select(
        "person_id",
        F.coalesce(F.col("n_live"), F.lit(0)).cast("bigint").alias("n_live"),
        F.coalesce(F.col("mrns"), F.lit("")).alias("mrns"),
    ).filter(F.col("n_live") != 1)


def visit_csn_conflicts(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Visits without exactly one unexpired visit serial number at the run time."""
    as_of = temporal.resolve_as_of(spark, as_of)
    ea = Tables(spark, root).encntr_alias
    live = F.col("encntr_alias_type_cd") == config.CSN_ALIAS_TYPE
    live = live & (F.col("end_effective_dt_tm") > ts_lit(temporal.midnight(as_of)))
    marked = ea.select("encntr_id", F.when(live, F.col("alias")).alias("_live_alias"))
    return marked.groupBy("encntr_id").agg(
        F.count("_live_alias").alias("n_live"), sorted_text("_live_alias", ", ").alias("csns")
    ).filter(F.col("n_live") != 1)


# --------------------------------------------------------- reference SQL

ORPHAN_EVENTS_SQL = """
SELECT DISTINCT clinical_event_id, event_id, parent_event_id, event_title_text, updt_dt_tm
FROM clinical_event c
WHERE parent_event_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM clinical_event p WHERE p.event_id = c.parent_event_id)"""

DUPLICATE_EVENT_ROWS_SQL = """
SELECT clinical_event_id, count(*) AS n_copies,
       count(DISTINCT (event_id, parent_event_id, person_id, encntr_id, event_cd, event_title_text,
                       result_val, result_status_cd, event_end_dt_tm, verified_dt_tm,
                       valid_until_dt_tm, updt_dt_tm)) = 1 AS identical
FROM clinical_event GROUP BY clinical_event_id HAVING count(*) >= 2"""

DEDUPE_CLINICAL_EVENTS_SQL = "SELECT DISTINCT * FROM clinical_event"

EVENT_CORRECTION_HISTORY_SQL = """
WITH v AS (
  SELECT DISTINCT clinical_event_id, event_id, result_val, result_status_cd, valid_until_dt_tm
  FROM clinical_event
),
o AS (
  SELECT *,
    row_number() OVER (PARTITION BY event_id ORDER BY valid_until_dt_tm ASC NULLS LAST,
                       clinical_event_id ASC) AS rn_first,
    row_number() OVER (PARTITION BY event_id ORDER BY valid_until_dt_tm DESC NULLS FIRST,
                       clinical_event_id DESC) AS rn_last,
    count(*) OVER (PARTITION BY event_id) AS n_versions
  FROM v
)
SELECT f.event_id, f.n_versions, f.result_val AS first_val, l.result_val AS last_val,
       l.result_status_cd AS last_status, f.result_val IS DISTINCT FROM l.result_val AS changed
FROM o f JOIN o l ON l.event_id = f.event_id AND l.rn_last = 1
WHERE f.rn_first = 1 AND f.n_versions >= 2"""

LATE_CHARTING_SQL = """
WITH r AS (
  SELECT DISTINCT clinical_event_id, event_end_dt_tm, verified_dt_tm FROM clinical_event
  WHERE result_val IS NOT NULL
)
SELECT CAST(date_trunc('month', event_end_dt_tm) AS DATE) AS month, count(*) AS n_rows,
       count(*) FILTER (WHERE verified_dt_tm > event_end_dt_tm + INTERVAL {late_days} DAY) AS n_late,
       count(*) FILTER (WHERE verified_dt_tm > event_end_dt_tm + INTERVAL {late_days} DAY) / count(*)
         AS late_share
FROM r GROUP BY 1"""

FORM_VOLUME_BY_MONTH_SQL = """
SELECT event_title_text, CAST(date_trunc('month', event_end_dt_tm) AS DATE) AS month,
       count(DISTINCT event_id) AS n_forms, count(DISTINCT person_id) AS n_patients
FROM clinical_event
WHERE parent_event_id = event_id AND valid_until_dt_tm > {midnight} AND result_status_cd IN ({statuses})
GROUP BY 1, 2"""

DISTINCT_CELL_VALUES_SQL = """
SELECT DISTINCT 'event_title_text' AS column_name, event_title_text AS value FROM clinical_event
WHERE event_title_text IS NOT NULL
UNION SELECT DISTINCT 'event_cd', CAST(event_cd AS VARCHAR) FROM clinical_event WHERE event_cd IS NOT NULL
UNION SELECT DISTINCT 'result_status_cd', CAST(result_status_cd AS VARCHAR) FROM clinical_event
WHERE result_status_cd IS NOT NULL"""

VALIDATE_PACKED_TIMESTAMPS_SQL = """
WITH r AS (
  SELECT clinical_event_id, event_title_text, result_val AS packed,
         CASE WHEN regexp_full_match(substr(result_val, 3, 14), '[0-9]{{14}}')
              THEN try_strptime(substr(result_val, 3, 14), '%Y%m%d%H%M%S') END AS result_ts
  FROM clinical_event
  WHERE event_title_text = 'Tonometry Time of Day'
     OR starts_with(event_title_text, 'Vision Correction Expiration Date')
)
SELECT clinical_event_id, event_title_text, packed, result_ts,
       strftime(result_ts, '%m/%d/%Y %H:%M:%S') AS result_text, result_ts IS NOT NULL AS valid
FROM r"""

EVENT_TREE_ROOTS_SQL = """
WITH RECURSIVE ids AS (SELECT DISTINCT event_id FROM clinical_event),
edges AS (
  SELECT i.event_id,
         (SELECT min(c.parent_event_id) FROM clinical_event c
          WHERE c.event_id = i.event_id AND c.parent_event_id IS NOT NULL
            AND c.parent_event_id <> c.event_id
            AND c.parent_event_id IN (SELECT event_id FROM ids)) AS parent
  FROM ids i
),
walk(event_id, cur, depth) AS (
  SELECT event_id, event_id, 0 FROM edges
  UNION ALL
  SELECT w.event_id, e.parent, w.depth + 1
  FROM walk w JOIN edges e ON e.event_id = w.cur
  WHERE e.parent IS NOT NULL AND w.depth < (SELECT count(*) FROM ids)
),
ends AS (
  SELECT w.event_id, w.cur, w.depth FROM walk w JOIN edges e ON e.event_id = w.cur
  WHERE e.parent IS NULL
)
SELECT i.event_id, ends.cur AS root_event_id, CAST(ends.depth AS INTEGER) AS depth,
       ends.event_id IS NULL AS in_cycle
FROM ids i LEFT JOIN ends ON ends.event_id = i.event_id"""

PATIENT_MRN_CONFLICTS_SQL = """
WITH live AS (
  SELECT * FROM person_alias
  WHERE person_alias_type_cd = 10 AND alias_pool_cd = 3110551 AND active_ind = 1
    AND end_effective_dt_tm > {midnight}
)
SELECT p.person_id, count(l.alias) AS n_live,
       coalesce(string_agg(l.alias, ', ' ORDER BY l.alias), '') AS mrns
FROM person p LEFT JOIN live l ON l.person_id = p.person_id
GROUP BY p.person_id HAVING count(l.alias) <> 1"""

VISIT_CSN_CONFLICTS_SQL = """
SELECT encntr_id,
       count(*) FILTER (WHERE encntr_alias_type_cd = 1077 AND end_effective_dt_tm > {midnight}) AS n_live,
       coalesce(string_agg(alias, ', ' ORDER BY alias)
                FILTER (WHERE encntr_alias_type_cd = 1077 AND end_effective_dt_tm > {midnight}), '') AS csns
FROM encntr_alias GROUP BY encntr_id
HAVING count(*) FILTER (WHERE encntr_alias_type_cd = 1077 AND end_effective_dt_tm > {midnight}) <> 1"""
