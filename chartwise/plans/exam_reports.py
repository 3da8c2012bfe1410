"""Reports on the converted exam output: normal rates, patient timelines, review samples."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise import config
from chartwise.functions import recode as rc
from chartwise.functions import temporal
from chartwise.functions.temporal import month_start
from chartwise.plans.conversion import exam_conversion, mapped_results, recode_exam_values_frames
from chartwise.sources.tables import Tables

YEAR_DAYS = 365


def exam_normal_rates(spark: SparkSession, root: str, as_of=None, days: int = YEAR_DAYS) -> DataFrame:
    """Monthly share of converted normal-finding elements recorded exactly as normal ('1')."""
    conv = exam_conversion(spark, root, as_of, days)
    rows = conv.filter(F.col("epic_data_element").endswith(" Normal"))
    return rows.groupBy("epic_data_element", month_start("result_datetime").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("epic_data_val") == "1", 1)).alias("n_normal"),
    ).withColumn("normal_share", F.col("n_normal") / F.col("n_rows"))


def patient_exam_timeline(spark: SparkSession, root: str, as_of=None, days: int = YEAR_DAYS) -> DataFrame:
    """Per record number: visits, exams, converted values, first and latest exam time."""
    conv = exam_conversion(spark, root, as_of, days)
    return conv.groupBy("mrn").agg(
        F.count_distinct("csn").alias("n_visits"),
        F.count_distinct("csn", "result_datetime").alias("n_exams"),
        F.count(F.lit(1)).alias("n_values"),
        F.min("result_datetime").alias("first_exam"),
        F.max("result_datetime").alias("last_exam"),
    )


def approx_patients_per_target(spark: SparkSession, root: str, as_of=None, days: int = YEAR_DAYS,
                               rsd: float = 0.01) -> DataFrame:
    """Approximate distinct record numbers per converted target element (HyperLogLog++ per group)."""
    conv = exam_conversion(spark, root, as_of, days)
    return conv.groupBy("epic_exam_area", "epic_data_element", "epic_cui").agg(
        F.approx_count_distinct("mrn", rsd).cast("double").alias("approx_patients")
    )


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, key_cols) -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by a seeded hash of its key.

    The decision depends only on the row's key and the seed, never on
    partitioning or task order, so reruns and retried tasks keep exactly
    the same rows.
    """
    bits = 53
    h = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols]), F.lit(1 << bits))
    return df.filter(h.cast("double") / float(1 << bits) < F.lit(fraction))


def sample_converted_rows(spark: SparkSession, root: str, as_of=None, fraction: float = 0.01,
                          seed: int = 17) -> DataFrame:
    """Random review sample of converted exam rows, reproducible for a seed."""
    conv = exam_conversion(spark, root, as_of)
    keys = ["mrn", "csn", "result_datetime", "epic_exam_area", "epic_data_element", "epic_cui"]
    return bernoulli_sample(conv, fraction, seed, keys)


def _normal_phrase():
    """The normal phrase of the row's rule, for rows recoded by the flag rules; else NULL."""
    expr = F.when(F.col("result_title") == rc.EXTERNAL_EXAM_TITLE, F.lit(rc.EXTERNAL_EXAM_NORMAL))
    for title, element, normal in rc.exam_normal_rules():
        expr = expr.when(
            (F.col("result_title") == title) & (F.col("epic_data_element") == element), F.lit(normal)
        )
    return expr


# White space stripped from both ends before comparing with the normal phrase.
EDGE_SPACE = r"^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$"


def near_miss_normal_texts(spark: SparkSession, root: str, as_of=None,
                           days: int = config.EXAM_DAYS) -> DataFrame:
    """Results recoded as not normal only because of case or surrounding white space."""
    as_of = temporal.resolve_as_of(spark, as_of)
    t = Tables(spark, root)
    mapped = mapped_results(t.clinical_event, t.code_map_csv, config.EXAM_MAP, as_of, days)
    rows = recode_exam_values_frames(mapped).withColumn("_phrase", _normal_phrase())
    stripped = F.lower(F.regexp_replace(F.col("result_val"), EDGE_SPACE, ""))
    near = rows.filter(
        F.col("_phrase").isNotNull()
        & (F.col("epic_data_val") == "0")
        & (stripped == F.lower(F.col("_phrase")))
        & (F.col("result_val") != F.col("_phrase"))
    )
    return near.groupBy("result_title", "epic_data_element", "result_val").agg(
        F.count(F.lit(1)).alias("n_rows")
    )


# --------------------------------------------------------- reference SQL
# Templates over ``converted`` (the exam conversion) or ``mapped``.

EXAM_NORMAL_RATES_SQL = """
SELECT epic_data_element, CAST(date_trunc('month', result_datetime) AS DATE) AS month, count(*) AS n_rows,
       count(*) FILTER (WHERE epic_data_val = '1') AS n_normal,
       count(*) FILTER (WHERE epic_data_val = '1') / count(*) AS normal_share
FROM converted WHERE ends_with(epic_data_element, ' Normal')
GROUP BY 1, 2"""

PATIENT_EXAM_TIMELINE_SQL = """
SELECT mrn, count(DISTINCT csn) AS n_visits, count(DISTINCT (csn, result_datetime)) AS n_exams,
       count(*) AS n_values, min(result_datetime) AS first_exam, max(result_datetime) AS last_exam
FROM converted GROUP BY mrn"""

NEAR_MISS_NORMAL_TEXTS_SQL = """
SELECT result_title, epic_data_element, result_val, count(*) AS n_rows
FROM (SELECT *, {recode} AS epic_data_val, {phrase} AS phrase FROM mapped)
WHERE phrase IS NOT NULL AND epic_data_val = '0'
  AND lower(regexp_replace(result_val, '^[ \\t\\n\\r\\f\\x0B]+|[ \\t\\n\\r\\f\\x0B]+$', '', 'g')) = lower(phrase)
  AND result_val <> phrase
GROUP BY 1, 2, 3"""


def normal_phrase_sql() -> str:
    parts = [f"CASE WHEN result_title = '{rc.EXTERNAL_EXAM_TITLE}' THEN '{rc.EXTERNAL_EXAM_NORMAL}'"]
    for title, element, normal in rc.exam_normal_rules():
        q = lambda s: "'" + s.replace("'", "''") + "'"
        parts.append(f"WHEN result_title = {q(title)} AND epic_data_element = {q(element)} THEN {q(normal)}")
    parts.append("END")
    return "\n".join(parts)


def conversion_changes(spark: SparkSession, root: str, as_of=None, previous=None,
                       days: int = config.EXAM_DAYS) -> DataFrame:
    """What the exam conversion at ``as_of`` changes against the run at ``previous``.

    ``previous`` defaults to one day before ``as_of``.  One row per output key
    present in either run whose value differs: ``status`` is 'added',
    'removed' or 'changed', with the old and new merged values.  Keys may
    hold NULL parts, so they are matched NULL-safely.
    """
    as_of = temporal.resolve_as_of(spark, as_of)
    previous = temporal.to_datetime(previous) if previous is not None else as_of - dt.timedelta(days=1)
    keys = ["mrn", "csn", "result_datetime", "epic_exam_area", "epic_data_element", "epic_cui"]
    new = exam_conversion(spark, root, as_of, days).select(
        *[F.col(k).alias(f"n_{k}") for k in keys], F.col("epic_data_val").alias("new_val")
    )
    old = exam_conversion(spark, root, previous, days).select(
        *[F.col(k).alias(f"o_{k}") for k in keys], F.col("epic_data_val").alias("old_val")
    )
    cond = None
    for k in keys:
        c = new[f"n_{k}"].eqNullSafe(old[f"o_{k}"])
        cond = c if cond is None else cond & c
    joined = new.join(old, cond, "full_outer").withColumn("_in_new", F.col("new_val").isNotNull()).withColumn(
        "_in_old", F.col("old_val").isNotNull()
    )
    status = (
        F.when(~F.col("_in_old"), F.lit("added"))
        .when(~F.col("_in_new"), F.lit("removed"))
        .when(F.col("new_val") != F.col("old_val"), F.lit("changed"))
    )
    return joined.select(
        *[F.when(F.col("_in_new"), F.col(f"n_{k}")).otherwise(F.col(f"o_{k}")).alias(k) for k in keys],
        status.alias("status"), "old_val", "new_val",
    ).filter(F.col("status").isNotNull())


# Over ``converted`` (the run at as_of) and ``before`` (the earlier run).
CONVERSION_CHANGES_SQL = """
SELECT coalesce(n.mrn, o.mrn) AS mrn, coalesce(n.csn, o.csn) AS csn,
       CASE WHEN n.epic_data_val IS NOT NULL THEN n.result_datetime ELSE o.result_datetime END AS result_datetime,
       CASE WHEN n.epic_data_val IS NOT NULL THEN n.epic_exam_area ELSE o.epic_exam_area END AS epic_exam_area,
       CASE WHEN n.epic_data_val IS NOT NULL THEN n.epic_data_element ELSE o.epic_data_element END AS epic_data_element,
       CASE WHEN n.epic_data_val IS NOT NULL THEN n.epic_cui ELSE o.epic_cui END AS epic_cui,
       CASE WHEN o.epic_data_val IS NULL THEN 'added' WHEN n.epic_data_val IS NULL THEN 'removed'
            ELSE 'changed' END AS status,
       o.epic_data_val AS old_val, n.epic_data_val AS new_val
FROM converted n FULL OUTER JOIN before o
  ON n.mrn IS NOT DISTINCT FROM o.mrn AND n.csn IS NOT DISTINCT FROM o.csn
 AND n.result_datetime IS NOT DISTINCT FROM o.result_datetime
 AND n.epic_exam_area IS NOT DISTINCT FROM o.epic_exam_area
 AND n.epic_data_element IS NOT DISTINCT FROM o.epic_data_element
 AND n.epic_cui IS NOT DISTINCT FROM o.epic_cui
WHERE o.epic_data_val IS NULL OR n.epic_data_val IS NULL OR n.epic_data_val <> o.epic_data_val"""
