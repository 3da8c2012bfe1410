"""Crosswalk maintenance: load, quarantine, combine and audit the hand-kept files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise import config
from chartwise.functions import temporal
from chartwise.operators.joins import anti_join
from chartwise.plans.conversion import FLATTEN_CTE_SQL, flatten_event_tree_frames, usable_crosswalk
from chartwise.plans.forms import form_catalog
from chartwise.session import new_run_dir, staged
from chartwise.sources import crosswalk as cw
from chartwise.sources.crosswalk import CROSSWALK_PARSE_SQL
from chartwise.sources.files import write_csv
from chartwise.sources.tables import Tables

TARGET_COLUMNS = [
    "file_name", "line_no", "cerner_form", "cerner_section", "event_code", "epic_exam_area",
    "epic_data_element", "epic_cui", "epic_format",
]


def load_crosswalk(spark: SparkSession, root: str, file_name: str = config.EXAM_MAP) -> DataFrame:
    """Typed mapping rows of one crosswalk file, well-formed lines only (repeats kept)."""
    return cw.load_crosswalk(Tables(spark, root).code_map_csv, file_name)


def crosswalk_rejects(spark: SparkSession, root: str, file_name: str = config.EXAM_MAP) -> DataFrame:
    """Lines of one crosswalk file that the loader refuses, with the reason."""
    return cw.crosswalk_rejects(Tables(spark, root).code_map_csv, file_name)


def crosswalk_targets(spark: SparkSession, root: str, extra_rows=None,
                      files=config.CROSSWALK_FILES) -> DataFrame:
    """Usable mappings of all crosswalk files in one table, plus literal extra rows.

    ``extra_rows`` are tuples (file_name, cerner_form, cerner_section,
    event_code, epic_exam_area, epic_data_element, epic_cui, epic_format);
    they get a NULL ``line_no``.
    """
    lines = Tables(spark, root).code_map_csv.filter(F.col("file_name").isin(*files))
    good = cw.usable_mappings(cw.load_crosswalk(lines)).select(*TARGET_COLUMNS)
    if not extra_rows:
        return good
    schema = ("file_name string, cerner_form string, cerner_section string, event_code bigint, "
              "epic_exam_area string, epic_data_element string, epic_cui string, epic_format string")
    extra = spark.createDataFrame([tuple(r) for r in extra_rows], schema).withColumn(
        "line_no", F.lit(None).cast("int")
    )
    return good.unionByName(extra.select(*TARGET_COLUMNS))


def crosswalk_conflicts(spark: SparkSession, root: str, files=config.CROSSWALK_FILES) -> DataFrame:
    """Source keys mapped by several usable lines, with the number of distinct targets."""
    lines = Tables(spark, root).code_map_csv.filter(F.col("file_name").isin(*files))
    good = cw.usable_mappings(cw.load_crosswalk(lines))
    target = F.struct("epic_exam_area", "epic_data_element", "epic_cui")
    return good.groupBy("file_name", "cerner_form", "cerner_section", "event_code").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct(target).alias("n_targets")
    ).filter(F.col("n_rows") >= 2)


def crosswalk_worksheet(spark: SparkSession, root: str, as_of=None, days: int = config.FORMS_DAYS,
                        out_dir: str | None = None) -> DataFrame:
    """Every field of the active forms with its present targets and how often it was charted in ``days`` days.

    One row per field and target; a field without targets has one row. The worksheet is also written to
    ``out_dir`` as header CSV, for the keepers of the crosswalks to fill in.
    """
    as_of = temporal.resolve_as_of(spark, as_of)
    key = ["cerner_form", "cerner_section", "event_code"]
    fields = form_catalog(spark, root, as_of, prefix="").filter("event_cd is not null").groupBy(
        F.col("form_name").alias("cerner_form"), F.col("section").alias("cerner_section"), F.col("event_cd").alias("event_code"),
    ).agg(F.min("event_code_display").alias("cerner_event_display"))
    target = ["epic_exam_area", "epic_data_element", "epic_cui", "epic_format"]
    targets = crosswalk_targets(spark, root).select(*key, *target).distinct()
    flat = flatten_event_tree_frames(Tables(spark, root).clinical_event, as_of, days)
    used = flat.groupBy(*[F.col(c).alias(k) for c, k in zip(("form_name", "section_name", "event_cd"), key)]).agg(
        F.count("*").alias("n_results"))
    sheet = fields.join(used, key, "left").join(targets, key, "left").select(
        "cerner_form", "cerner_section", "cerner_event_display", "event_code", *target, F.coalesce("n_results", F.lit(0)).alias("n_results"))
    sheet = staged(sheet, "worksheet")
    write_csv(sheet, out_dir or new_run_dir(spark, "worksheet-csv"))
    return sheet


def _matched_keys(flat: DataFrame) -> DataFrame:
    return flat.select(
        F.col("event_cd").alias("event_code"), F.col("form_name").alias("cerner_form"),
        F.col("section_name").alias("cerner_section"),
    ).distinct()


def crosswalk_unused_rows(spark: SparkSession, root: str, as_of=None, file: str = config.EXAM_MAP,
                          days: int = config.EXAM_DAYS) -> DataFrame:
    """Usable crosswalk lines that match no charted result in the window."""
    as_of = temporal.resolve_as_of(spark, as_of)
    t = Tables(spark, root)
    mapping = usable_crosswalk(t.code_map_csv, file)
    lines = cw.usable_mappings(cw.load_crosswalk(t.code_map_csv, file))
    flat = flatten_event_tree_frames(t.clinical_event, as_of, days, mapping=mapping)
    unused = anti_join(lines, _matched_keys(flat), ["event_code", "cerner_form", "cerner_section"])
    return unused.select("line_no", "cerner_form", "cerner_section", "event_code", "epic_data_element")


def unmapped_results(spark: SparkSession, root: str, as_of=None, file: str = config.EXAM_MAP,
                     days: int = config.EXAM_DAYS) -> DataFrame:
    """Charted result kinds in the window that no usable crosswalk line maps."""
    as_of = temporal.resolve_as_of(spark, as_of)
    t = Tables(spark, root)
    mapping = usable_crosswalk(t.code_map_csv, file).select(
        F.col("event_code").alias("event_cd"), F.col("cerner_form").alias("form_name"),
        F.col("cerner_section").alias("section_name"),
    ).distinct()
    flat = flatten_event_tree_frames(t.clinical_event, as_of, days)
    rest = anti_join(flat, mapping, ["event_cd", "form_name", "section_name"])
    return rest.groupBy("form_name", "section_name", "event_cd", "result_title").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("person_id").alias("n_patients")
    )


def event_code_usage(spark: SparkSession, root: str, files=config.CROSSWALK_FILES) -> DataFrame:
    """Every charted event code with its display text from the crosswalks and its volume.

    Events are reduced to one row per code before the code table (small,
    size-checked broadcast) is attached.
    """
    t = Tables(spark, root)
    lines = t.code_map_csv.filter(F.col("file_name").isin(*files))
    codes = cw.load_crosswalk(lines).filter(F.col("event_code").isNotNull()).groupBy(
        F.col("event_code").alias("event_cd")
    ).agg(F.min("cerner_event_display").alias("display"))
    usage = t.clinical_event.filter(F.col("event_cd").isNotNull()).groupBy("event_cd").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("event_id").alias("n_events")
    )
    return usage.join(codes, "event_cd", "left").select(
        "event_cd", "display", "n_rows", "n_events"
    )


# --------------------------------------------------------- reference SQL

CROSSWALK_TARGETS_SQL = "WITH " + CROSSWALK_PARSE_SQL + """
SELECT file_name, line_no, cerner_form, cerner_section, event_code, epic_exam_area, epic_data_element,
       epic_cui, epic_format
FROM xw_parsed
WHERE reason IS NULL AND event_code IS NOT NULL AND epic_data_element IS NOT NULL
  AND file_name IN ('exam_map.csv', 'optical_rx_map.csv', 'forms_map.csv')"""

CROSSWALK_CONFLICTS_SQL = "WITH " + CROSSWALK_PARSE_SQL + """
SELECT file_name, cerner_form, cerner_section, event_code, count(*) AS n_rows,
       count(DISTINCT (epic_exam_area, epic_data_element, epic_cui)) AS n_targets
FROM xw_parsed
WHERE reason IS NULL AND event_code IS NOT NULL AND epic_data_element IS NOT NULL
  AND file_name IN ('exam_map.csv', 'optical_rx_map.csv', 'forms_map.csv')
GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2"""

EVENT_CODE_USAGE_SQL = "WITH " + CROSSWALK_PARSE_SQL + """,
codes AS (
  SELECT event_code, min(cerner_event_display) AS display FROM xw_parsed
  WHERE reason IS NULL AND event_code IS NOT NULL
    AND file_name IN ('exam_map.csv', 'optical_rx_map.csv', 'forms_map.csv')
  GROUP BY event_code
)
SELECT c.event_cd, codes.display, count(*) AS n_rows, count(DISTINCT c.event_id) AS n_events
FROM clinical_event c LEFT JOIN codes ON codes.event_code = c.event_cd
WHERE c.event_cd IS NOT NULL
GROUP BY c.event_cd, codes.display"""

_XW_FLAT_SQL = "WITH " + CROSSWALK_PARSE_SQL + "," + FLATTEN_CTE_SQL + """,
xw AS (
  SELECT * FROM xw_parsed
  WHERE reason IS NULL AND file_name = '{file}'
    AND event_code IS NOT NULL AND epic_data_element IS NOT NULL
)"""

CROSSWALK_UNUSED_ROWS_SQL = _XW_FLAT_SQL + """
SELECT line_no, cerner_form, cerner_section, event_code, epic_data_element FROM xw
WHERE NOT EXISTS (SELECT 1 FROM flat WHERE flat.event_cd = xw.event_code
                  AND flat.form_name = xw.cerner_form AND flat.section_name = xw.cerner_section)"""

UNMAPPED_RESULTS_SQL = _XW_FLAT_SQL + """
SELECT form_name, section_name, event_cd, result_title, count(*) AS n_rows,
       count(DISTINCT person_id) AS n_patients
FROM flat
WHERE NOT EXISTS (SELECT 1 FROM xw WHERE flat.event_cd = xw.event_code
                  AND flat.form_name = xw.cerner_form AND flat.section_name = xw.cerner_section)
GROUP BY 1, 2, 3, 4"""
