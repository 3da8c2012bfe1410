"""Pre-admission lists: confirmed admissions in the coming days, with and without live coverage.

A coverage counts if it is the account's first or second and its plan is known. It is live if the
plan has not ended by the admission; its start is not checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.functions import temporal
from chartwise.sources.tables import Tables

# Patient classes of inpatient-type accounts: inpatient, observation, day surgery.
ADMISSION_CLASSES = ("2", "4", "11")
CONFIRMED = 1
COVERAGE_LINES = (1, 2)


def confirmed_visits(visits: DataFrame, as_of, days: int, classes=ADMISSION_CLASSES) -> DataFrame:
    """Confirmed visits of the given classes, with ``ends``: when each counted coverage ends."""
    picked = visits.filter(
        F.col("adt_pat_class_c").isin(*classes)
        & temporal.within_next(F.col("exp_admission_time"), as_of, days)
        & (F.col("admit_conf_stat_c") == CONFIRMED)
    )
    counted = F.filter("coverages", lambda c: c["line"].isin(*COVERAGE_LINES) & c["plan"].isNotNull())
    ends = F.when(F.col("hsp_account_id").isNotNull(), F.transform(counted, lambda c: c["plan"]["term_date"]))
    return picked.withColumn("ends", F.coalesce(ends, F.array().cast("array<timestamp_ntz>")))


def live_ends():
    return F.filter("ends", lambda end: end.isNull() | (end >= F.col("exp_admission_time")))


def upcoming_admissions(spark: SparkSession, root: str, as_of=None, days: int = 14,
                        classes=ADMISSION_CLASSES) -> DataFrame:
    """Confirmed admissions within ``days`` days, once per live coverage.

    Visits of unknown patients and without a live coverage are left out.
    """
    as_of = temporal.resolve_as_of(spark, as_of)
    visits = Tables(spark, root).pat_enc_hsp
    columns = [c for c in visits.columns if c not in ("patient", "coverages")]
    found = confirmed_visits(visits, as_of, days, classes).filter(F.col("patient").isNotNull())
    return found.select(F.col("patient.pat_mrn_id").alias("pat_mrn_id"), *columns,
                        F.explode(live_ends()).alias("term_date"))


def admissions_without_coverage(spark: SparkSession, root: str, as_of=None, days: int = 14) -> DataFrame:
    """Confirmed admissions within ``days`` days that no coverage pays for, with the reason.

    ``reason`` is ``no_account``, ``no_coverage`` or ``ended``; ``last_term_date`` says when the
    last coverage of an ``ended`` visit ran out.
    """
    as_of = temporal.resolve_as_of(spark, as_of)
    bare = confirmed_visits(Tables(spark, root).pat_enc_hsp, as_of, days).filter(F.size(live_ends()) == 0)
    return bare.select(
        "pat_enc_csn_id", "pat_id", F.col("patient.pat_mrn_id").alias("pat_mrn_id"), "hsp_account_id",
        "exp_admission_time",
        F.when(F.col("hsp_account_id").isNull(), "no_account").when(F.size("ends") == 0, "no_coverage")
        .otherwise("ended").alias("reason"),
        F.array_max("ends").alias("last_term_date"),
    )
