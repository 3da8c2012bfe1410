"""Wide exam output: dynamic pivots of the long exam conversion and their CSV forms.

Only the pivot names (bounded by the crosswalk's target elements) reach the
driver: they become the column list of one ``groupBy().pivot()``, which is a
single shuffle of the long rows.  ``crosswalk`` names a mapping file to use
in place of the ``code_map_csv`` table.  The long rows are written once and read for
each step, so the conversion behind them runs once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartwise.operators.merge import ordered_text
from chartwise.operators.reshape import (
    PIVOT_KEYS,
    cell_grid,
    discover_names,
    first_seen_order,
    pivot_wide,
)
from chartwise.plans.conversion import convert_exam_long
from chartwise.session import new_run_dir, staged
from chartwise.sources.files import read_csv_strings, write_csv


def _long(spark: SparkSession, root: str, as_of=None, crosswalk: str | None = None) -> DataFrame:
    return convert_exam_long(spark, root, as_of, crosswalk=crosswalk)


def convert_exam_wide_cells(spark: SparkSession, root: str, as_of=None, crosswalk: str | None = None) -> DataFrame:
    """The full wide-pivot cell grid in long form; blanks are ''."""
    long = staged(_long(spark, root, as_of, crosswalk), "exam-long")
    return cell_grid(long, PIVOT_KEYS, "pivot_column", "epic_data_val")


def pivot_name_order(spark: SparkSession, root: str, as_of=None, crosswalk: str | None = None) -> DataFrame:
    """Pivot names ranked by first appearance in time (the wide output's column order)."""
    return first_seen_order(_long(spark, root, as_of, crosswalk), "pivot_column", "result_datetime")


def pivot_name_list(spark: SparkSession, root: str, as_of=None, crosswalk: str | None = None) -> DataFrame:
    """One row: the sorted distinct quoted pivot names, ready to paste, and their count."""
    names = _long(spark, root, as_of, crosswalk).filter(F.col("pivot_column").isNotNull()).select(
        "pivot_column"
    ).distinct().withColumn("_quoted", F.concat(F.lit("'"), F.col("pivot_column"), F.lit("'")))
    return names.agg(
        ordered_text("_quoted", ", ", ["pivot_column ASC"]).alias("names"),
        F.count(F.lit(1)).alias("n_names"),
    )


def _ordered_names(long: DataFrame) -> list[str]:
    order = first_seen_order(long, "pivot_column", "result_datetime")
    names = discover_names(long.filter(F.col("pivot_column").isNotNull()), "pivot_column", PIVOT_KEYS)
    rank = {r["pivot_column"]: r["position"] for r in order.collect()}
    return sorted(names, key=lambda n: rank[n])


def convert_exam_wide(spark: SparkSession, root: str, as_of=None, out_dir: str | None = None,
                      crosswalk: str | None = None) -> DataFrame:
    """Wide exam output (one row per patient, visit and time; one column per pivot name), written as CSV.

    Columns follow first appearance in time; blanks are ''.  The CSV goes to
    ``out_dir/wide_csv``.  Returns the wide DataFrame.
    """
    out_dir = out_dir or new_run_dir(spark, "exam-wide")
    long = staged(_long(spark, root, as_of, crosswalk).filter(F.col("pivot_column").isNotNull()), "exam-long")
    names = _ordered_names(long)
    wide = pivot_wide(long, PIVOT_KEYS, "pivot_column", "epic_data_val", names)
    write_csv(wide, f"{out_dir}/wide_csv")
    return wide


def convert_exam_wide_listed(spark: SparkSession, root: str, as_of=None, names=None,
                             crosswalk: str | None = None) -> DataFrame:
    """Wide exam output on a caller-given list of pivot names (default: all names, sorted).

    Names that never occur give all-'' columns; rows whose name is not listed
    are ignored.
    """
    long = _long(spark, root, as_of, crosswalk).filter(F.col("pivot_column").isNotNull())
    if names is None:
        names = discover_names(long, "pivot_column", PIVOT_KEYS)
    return pivot_wide(long, PIVOT_KEYS, "pivot_column", "epic_data_val", list(names))


CSV_HEADER = ["MRN", "CSN", "RESULT_DATETIME", "PIVOT_COLUMN", "EPIC_DATA_VAL"]


def pivot_csv_roundtrip(spark: SparkSession, root: str, as_of=None, out_dir: str | None = None,
                        crosswalk: str | None = None) -> DataFrame:
    """Long exam output -> header CSV -> strings -> wide pivot -> wide CSV.

    Returns the wide table read back from the written CSV (all strings).
    """
    out_dir = out_dir or new_run_dir(spark, "pivot-csv")
    long = _long(spark, root, as_of, crosswalk).select(
        *[F.col(c.lower()).cast("string").alias(c) for c in CSV_HEADER]
    )
    write_csv(long, f"{out_dir}/long_csv")
    text = read_csv_strings(spark, f"{out_dir}/long_csv").filter(F.col("PIVOT_COLUMN") != "")
    keys = CSV_HEADER[:3]
    names = discover_names(text, "PIVOT_COLUMN", keys)
    wide = pivot_wide(text, keys, "PIVOT_COLUMN", "EPIC_DATA_VAL", names)
    write_csv(wide, f"{out_dir}/wide_csv")
    return read_csv_strings(spark, f"{out_dir}/wide_csv")


# --------------------------------------------------------- reference SQL
# Over ``long`` (the long exam output).

CONVERT_EXAM_WIDE_CELLS_SQL = """
WITH l AS (SELECT * FROM long WHERE pivot_column IS NOT NULL),
g AS (SELECT DISTINCT mrn, csn, result_datetime FROM l),
n AS (SELECT DISTINCT pivot_column FROM l)
SELECT g.mrn, g.csn, g.result_datetime, n.pivot_column,
       coalesce((SELECT max(l.epic_data_val) FROM l
                 WHERE l.mrn = g.mrn AND l.csn = g.csn AND l.result_datetime = g.result_datetime
                   AND l.pivot_column = n.pivot_column), '') AS cell
FROM g, n"""

PIVOT_NAME_LIST_SQL = """
SELECT coalesce(string_agg('''' || pivot_column || '''', ', ' ORDER BY pivot_column), '') AS names,
       count(*) AS n_names
FROM (SELECT DISTINCT pivot_column FROM long WHERE pivot_column IS NOT NULL)"""

PIVOT_NAME_ORDER_SQL = """
SELECT pivot_column, first_seen,
       CAST(row_number() OVER (ORDER BY first_seen ASC NULLS LAST, pivot_column ASC) AS INTEGER) AS position
FROM (SELECT pivot_column, min(result_datetime) AS first_seen FROM long
      WHERE pivot_column IS NOT NULL GROUP BY pivot_column)"""
