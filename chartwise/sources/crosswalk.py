"""Tolerant loader for the hand-kept crosswalk CSV files.

A crosswalk file maps a charted result kind (form, section, event code) to a
target element (exam area, data element, concept id).  The files are edited
by hand, so the loader splits every line into good rows and rejected rows
with a reason instead of failing the job.

Format: one header line; comma separators; optional double quotes around a
field, a doubled quote inside quotes being one quote and commas inside
quotes belonging to the field; no other escape; spaces kept.  Fields that
are empty or exactly ``NULL``, ``null`` or ``\\N`` become NULL.

Parsing is a column expression over the records (one regular expression
each), so a file of any size is split across tasks; the line numbers come
with the records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.sources.records import read_records, split_fields

# Positional columns of a crosswalk line and their maximum lengths.
CROSSWALK_FIELDS = (
    ("cerner_form", 40),
    ("cerner_section", 40),
    ("cerner_event_display", 60),
    ("cerner_event_code", 40),
    ("epic_exam_area", 40),
    ("epic_data_element", 40),
    ("epic_cui", 40),
    ("epic_format", 40),
    ("comment", 80),
)

# Tokens read as NULL.
NULL_TOKENS = ("", "NULL", "null", "\\N")

# A whole number, optionally written with a zero fraction such as 7.00.
WHOLE_NUMBER = r"^[+-]?[0-9]+(\.0*)?\z"

GOOD_COLUMNS = ["line_no"] + [name for name, _ in CROSSWALK_FIELDS] + ["event_code"]


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse raw lines (``file_name``, ``line_no``, ``line``) of one or more files.

    Returns every non-header line with its fields, the parsed ``event_code``
    and ``reason`` (NULL for a good line, else ``field_count``, ``too_long``
    or ``bad_code``, tested in that order).
    """
    parsed = lines.filter(F.col("line_no") > 1).withColumn("_fields", split_fields(F.col("line")))
    cells = [F.try_element_at(F.col("_fields"), F.lit(i + 1)) for i in range(len(CROSSWALK_FIELDS))]
    field = [F.when(~c.isin(*NULL_TOKENS), c) for c in cells]
    n_fields = F.size("_fields")
    too_long = F.lit(False)
    for i, (_, limit) in enumerate(CROSSWALK_FIELDS):
        too_long = too_long | (F.coalesce(F.length(field[i]), F.lit(0)) > limit)
    code = field[3]
    code_int = F.regexp_extract(code, r"^([+-]?[0-9]+)", 1).try_cast("bigint")
    code_ok = code.isNull() | (code.rlike(WHOLE_NUMBER) & code_int.isNotNull())
    reason = (
        F.when(n_fields != len(CROSSWALK_FIELDS), F.lit("field_count"))
        .when(too_long, F.lit("too_long"))
        .when(~code_ok, F.lit("bad_code"))
    )
    out = parsed.select(
        "file_name",
        "line_no",
        "line",
        *[field[i].alias(name) for i, (name, _) in enumerate(CROSSWALK_FIELDS)],
        F.when(code_ok, code_int).alias("event_code"),
        reason.alias("reason"),
    )
    return out


def load_crosswalk(lines: DataFrame, file_name: str | None = None) -> DataFrame:
    """Good rows of one crosswalk file (or all files when ``file_name`` is None)."""
    if file_name is not None:
        lines = lines.filter(F.col("file_name") == file_name)
    parsed = parse_lines(lines).filter(F.col("reason").isNull())
    cols = GOOD_COLUMNS if file_name is not None else ["file_name"] + GOOD_COLUMNS
    return parsed.select(*cols)


def crosswalk_rejects(lines: DataFrame, file_name: str | None = None) -> DataFrame:
    """Rejected non-header lines with their reason: the quarantine of ``load_crosswalk``."""
    if file_name is not None:
        lines = lines.filter(F.col("file_name") == file_name)
    parsed = parse_lines(lines).filter(F.col("reason").isNotNull())
    cols = ["line_no", "line", "reason"]
    if file_name is None:
        cols = ["file_name"] + cols
    return parsed.select(*cols)


def usable_mappings(good: DataFrame) -> DataFrame:
    """Mappings a conversion can use: both the event code and the target element are set."""
    return good.filter(F.col("event_code").isNotNull() & F.col("epic_data_element").isNotNull())


def lines_from_files(spark: SparkSession, paths: list[str] | str, quoted_breaks: bool = True) -> DataFrame:
    """Records of crosswalk files on storage: ``file_name``, ``line_no`` of the first line, ``line``.

    A line break inside a quoted field belongs to the field. With ``quoted_breaks`` off, each line
    is a record of its own, so a field that was broken in two is rejected.
    """
    records = read_records(spark, paths, quoted_breaks)
    return records.select(F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"), "line_no", "line")


# Reference SQL (DuckDB) for the loader, over a ``code_map_csv`` view of raw
# lines: common table expressions ending in ``xw_parsed``, one row per
# non-header line with its fields, ``event_code`` and ``reason``.
CROSSWALK_PARSE_SQL = r"""
xw_split AS (
  SELECT file_name, line_no, line,
         list_transform(
           regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
           lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                     THEN replace(substring(x, 2, length(x) - 2), '""', '"') ELSE x END
         ) AS fields
  FROM code_map_csv
  WHERE line_no > 1
),
xw_cells AS (
  SELECT file_name, line_no, line, len(fields) AS n_fields,
         CASE WHEN fields[1] IN ('', 'NULL', 'null', '\N') THEN NULL ELSE fields[1] END AS cerner_form,
         CASE WHEN fields[2] IN ('', 'NULL', 'null', '\N') THEN NULL ELSE fields[2] END AS cerner_section,
         CASE WHEN fields[3] IN ('', 'NULL', 'null', '\N') THEN NULL ELSE fields[3] END AS cerner_event_display,
         CASE WHEN fields[4] IN ('', 'NULL', 'null', '\N') THEN NULL ELSE fields[4] END AS cerner_event_code,
         CASE WHEN fields[5] IN ('', 'NULL', 'null', '\N') THEN NULL ELSE fields[5] END AS epic_exam_area,
         CASE WHEN fields[6] IN ('', 'NULL', 'null', '\N') THEN NULL ELSE fields[6] END AS epic_data_element,
         CASE WHEN fields[7] IN ('', 'NULL', 'null', '\N') THEN NULL ELSE fields[7] END AS epic_cui,
         CASE WHEN fields[8] IN ('', 'NULL', 'null', '\N') THEN NULL ELSE fields[8] END AS epic_format,
         CASE WHEN fields[9] IN ('', 'NULL', 'null', '\N') THEN NULL ELSE fields[9] END AS comment
  FROM xw_split
),
xw_coded AS (
  SELECT *,
         cerner_event_code IS NULL
           OR (regexp_matches(cerner_event_code, '^[+-]?[0-9]+(\.0*)?$')
               AND TRY_CAST(regexp_extract(cerner_event_code, '^([+-]?[0-9]+)', 1) AS BIGINT) IS NOT NULL)
           AS code_ok
  FROM xw_cells
),
xw_parsed AS (
  SELECT file_name, line_no, line, cerner_form, cerner_section, cerner_event_display,
         cerner_event_code, epic_exam_area, epic_data_element, epic_cui, epic_format, comment,
         CASE WHEN code_ok THEN TRY_CAST(regexp_extract(cerner_event_code, '^([+-]?[0-9]+)', 1) AS BIGINT) END
           AS event_code,
         CASE WHEN n_fields <> 9 THEN 'field_count'
              WHEN coalesce(length(cerner_form), 0) > 40 OR coalesce(length(cerner_section), 0) > 40
                OR coalesce(length(cerner_event_display), 0) > 60 OR coalesce(length(cerner_event_code), 0) > 40
                OR coalesce(length(epic_exam_area), 0) > 40 OR coalesce(length(epic_data_element), 0) > 40
                OR coalesce(length(epic_cui), 0) > 40 OR coalesce(length(epic_format), 0) > 40
                OR coalesce(length(comment), 0) > 80 THEN 'too_long'
              WHEN NOT code_ok THEN 'bad_code'
         END AS reason
  FROM xw_coded
)"""

LOAD_CROSSWALK_SQL = (
    "WITH " + CROSSWALK_PARSE_SQL + """
SELECT line_no, cerner_form, cerner_section, cerner_event_display, cerner_event_code,
       epic_exam_area, epic_data_element, epic_cui, epic_format, comment, event_code
FROM xw_parsed WHERE reason IS NULL AND file_name = '{file}'"""
)

CROSSWALK_REJECTS_SQL = (
    "WITH " + CROSSWALK_PARSE_SQL + """
SELECT line_no, line, reason FROM xw_parsed WHERE reason IS NOT NULL AND file_name = '{file}'"""
)
