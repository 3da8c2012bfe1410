"""Form conversion: charted eye-clinic results -> target record elements.

The chain, for one run time ``as_of`` and look-back ``days``:

1. ``current_event_versions`` - live versions of clinical events;
2. ``flatten_event_tree``     - form -> section -> result triples;
3. crosswalk join             - (event code, form, section) -> target element;
4. patient filters            - drop test patients, attach record and visit numbers;
5. recoding                   - ordered rule set of the conversion;
6. merge                      - one text per (mrn, csn, time, element).

Scale notes.  The crosswalk is a hand-kept file: its event codes, form and
section names filter the three event scans through semi-joins, so only mapped
results reach the tree joins.  Forms carry the only time bound (the look-back), which
reaches the Parquet scan as a range filter; the sections found under them are written down and then
filter the results before these are shuffled.  Patient joins run on
``person_id``, which is skewed (one patient may hold a tenth of all rows):
there is one such join, which adaptive execution can split.  The final merge is a hash
aggregate with partial aggregation before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise import config
from chartwise.functions import recode as rc
from chartwise.functions import temporal
from chartwise.functions.temporal import ts_lit
from chartwise.operators.hierarchy import flatten_three_levels
from chartwise.operators.joins import (
    attach_alias,
    real_subjects,
    semi_join,
)
from chartwise.operators.merge import ordered_text
from chartwise.session import new_run_dir, staged
from chartwise.sources import crosswalk as cw
from chartwise.sources.crosswalk import CROSSWALK_PARSE_SQL
from chartwise.sources.tables import Tables, table_path

OUTPUT_KEYS = ["mrn", "csn", "result_datetime", "epic_exam_area", "epic_data_element", "epic_cui"]
OUTPUT_COLUMNS = OUTPUT_KEYS + ["epic_data_val"]
FLAT_COLUMNS = [
    "person_id", "encntr_id", "form_name", "section_name", "event_id", "event_cd",
    "result_title", "result_val", "result_datetime",
]
MAPPING_COLUMNS = [
    "cerner_form", "cerner_section", "event_code", "epic_exam_area", "epic_data_element",
    "epic_cui", "epic_format",
]
# Partition column that ``partition_events`` adds to the event table.
EVENT_MONTH = "event_month"
MERGE_ORDER = ["result_title ASC NULLS LAST", "epic_data_val ASC NULLS LAST"]


# ---------------------------------------------------------------- live rows

def current_event_versions_frames(events: DataFrame, as_of) -> DataFrame:
    """Rows current and accepted at the run time (validity after its midnight)."""
    return events.filter(
        temporal.current_rows(F.col("valid_until_dt_tm"), F.col("result_status_cd"), as_of)
    )


def current_event_versions(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Clinical event rows current and accepted at ``as_of``; repeats stay, columns unchanged."""
    as_of = temporal.resolve_as_of(spark, as_of)
    return current_event_versions_frames(Tables(spark, root).clinical_event, as_of)


# ------------------------------------------------------------------ flatten

def flatten_event_tree_frames(
    events: DataFrame, as_of, days: int, mapping: DataFrame | None = None,
    visits: DataFrame | None = None,
) -> DataFrame:
    """Form -> section -> result triples of live rows, forms within the look-back.

    A form is any live row whose ``event_end_dt_tm`` is on or after midnight
    ``days`` days before the run date; a section is a live child of a form
    (not the form itself); a result is a live child of a section.  Repeated
    rows multiply.  With ``mapping`` (usable crosswalk rows) given, only
    forms, sections and results that some mapping row names are scanned;
    the crosswalk join still decides the final match.  With ``visits`` (a
    frame of ``encntr_id``) given, only forms of those visits are read.
    """
    live = current_event_versions_frames(events, as_of)
    form_from = ts_lit(temporal.days_before(as_of, days))
    forms = live.filter(F.col("event_end_dt_tm") >= form_from)
    if EVENT_MONTH in events.columns:  # the table is partitioned by it: skip the files of earlier months
        forms = forms.filter(F.col(EVENT_MONTH) >= F.trunc(F.to_date(form_from), "month"))
    forms = forms.select(
        F.col("event_id").alias("t_event_id"),
        F.col("parent_event_id").alias("t_parent_event_id"),
        "person_id",
        "encntr_id",
        F.col("event_title_text").alias("form_name"),
        F.col("event_end_dt_tm").alias("form_time"),
    )
    sections = live.select(
        F.col("event_id").alias("m_event_id"),
        F.col("parent_event_id").alias("m_parent_event_id"),
        F.col("event_title_text").alias("section_name"),
    )
    results = live.select(
        "event_id",
        F.col("event_id").alias("b_event_id"),
        F.col("parent_event_id").alias("b_parent_event_id"),
        "event_cd",
        F.col("event_title_text").alias("result_title"),
        "result_val",
        F.col("verified_dt_tm").alias("result_datetime"),
    )
    if mapping is not None:
        codes = mapping.select(F.col("event_code").alias("event_cd"))
        form_names = mapping.select(F.col("cerner_form").alias("form_name"))
        section_names = mapping.select(F.col("cerner_section").alias("section_name"))
        results = semi_join(results, codes, "event_cd")
        forms = semi_join(forms, form_names, "form_name")
        sections = semi_join(sections, section_names, "section_name")
    if visits is not None:
        forms = semi_join(forms, visits.select("encntr_id").distinct(), "encntr_id")
    chosen = F.col("form_time") >= form_from
    return flatten_three_levels(forms, sections, results, chosen=chosen).select(*FLAT_COLUMNS)


def partition_events(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Write the event table to ``out_root`` by month of ``event_end_dt_tm``, so that look-backs skip old files.

    The conversions read it like the original. Rows without an end lie in a partition of their own,
    which no look-back reads. Returns the written table.
    """
    months = Tables(spark, root).clinical_event.withColumn(EVENT_MONTH, temporal.month_start(F.col("event_end_dt_tm")))
    path = table_path(out_root, "clinical_event")
    # A month may hold any share of the rows; the second key spreads it over several tasks and files.
    spread = F.pmod(F.xxhash64("event_id"), F.lit(8))
    months.repartition(EVENT_MONTH, spread).write.partitionBy(EVENT_MONTH).parquet(path)
    return spark.read.parquet(path)


def flatten_event_tree(spark: SparkSession, root: str, as_of=None, days: int = config.EXAM_DAYS) -> DataFrame:
    """One row per current (form, section, result) triple with the form's patient and visit."""
    as_of = temporal.resolve_as_of(spark, as_of)
    return flatten_event_tree_frames(Tables(spark, root).clinical_event, as_of, days)


# ---------------------------------------------------------------- crosswalk

def usable_crosswalk(lines: DataFrame, file_name: str) -> DataFrame:
    """Good rows of one crosswalk file with event code and target element set."""
    return cw.usable_mappings(cw.load_crosswalk(lines, file_name)).select(*MAPPING_COLUMNS)


def map_results(flat: DataFrame, mapping: DataFrame) -> DataFrame:
    """Every (result, crosswalk row) pair on event code, form name and section name (exact)."""
    cond = (
        (flat["event_cd"] == mapping["event_code"])
        & (flat["form_name"] == mapping["cerner_form"])
        & (flat["section_name"] == mapping["cerner_section"])
    )
    return flat.join(mapping, cond, "inner").drop("cerner_form", "cerner_section", "event_code")


def mapped_results(events: DataFrame, lines: DataFrame, file_name: str, as_of, days: int,
                   visits: DataFrame | None = None) -> DataFrame:
    mapping = usable_crosswalk(lines, file_name)
    flat = flatten_event_tree_frames(events, as_of, days, mapping=mapping, visits=visits)
    return map_results(flat, mapping)


# ------------------------------------------------------------------ recoding

def recode_exam_values_frames(mapped: DataFrame) -> DataFrame:
    return mapped.withColumn("epic_data_val", rc.recode(rc.exam_rules()))


def recode_prescription_values_frames(mapped: DataFrame) -> DataFrame:
    return mapped.withColumn("epic_data_val", rc.recode(rc.prescription_rules()))


def recode_exam_values(spark: SparkSession, root: str, as_of=None, days: int = config.EXAM_DAYS) -> DataFrame:
    """Exam rules applied to mapped exam results (no patient filters)."""
    as_of = temporal.resolve_as_of(spark, as_of)
    t = Tables(spark, root)
    mapped = mapped_results(t.clinical_event, t.code_map_csv, config.EXAM_MAP, as_of, days)
    return recode_exam_values_frames(mapped).select(
        "event_id", "result_title", "epic_data_element", "result_val", "epic_data_val"
    )


def recode_prescription_values(
    spark: SparkSession, root: str, as_of=None, days: int = config.PRESCRIPTION_DAYS
) -> DataFrame:
    """Prescription rules applied to mapped optical results (no patient filters)."""
    as_of = temporal.resolve_as_of(spark, as_of)
    t = Tables(spark, root)
    mapped = mapped_results(t.clinical_event, t.code_map_csv, config.OPTICAL_RX_MAP, as_of, days)
    return recode_prescription_values_frames(mapped).select(
        "event_id", "form_name", "result_title", "epic_data_element", "result_val", "epic_data_val"
    )


# ---------------------------------------------------------------- conversion

def live_mrns(person_alias: DataFrame, as_of) -> DataFrame:
    """Live hospital record numbers: type, pool, active and unexpired at the run date."""
    return person_alias.filter(
        (F.col("person_alias_type_cd") == config.MRN_ALIAS_TYPE)
        & (F.col("alias_pool_cd") == config.MRN_POOL)
        & (F.col("active_ind") == 1)
        & (F.col("end_effective_dt_tm") > ts_lit(temporal.midnight(as_of)))
    )


def live_csns(encntr_alias: DataFrame, as_of) -> DataFrame:
    """Unexpired visit serial numbers (no active check)."""
    return encntr_alias.filter(
        (F.col("encntr_alias_type_cd") == config.CSN_ALIAS_TYPE)
        & (F.col("end_effective_dt_tm") > ts_lit(temporal.midnight(as_of)))
    )


def extract_patients(mapped: DataFrame, person: DataFrame, person_alias: DataFrame,
                     encntr_alias: DataFrame, as_of) -> DataFrame:
    """Drop test patients, then pair with every live record number and visit number.

    Patients and record numbers meet first, so results join them once and a patient with very
    many results can be split.
    """
    real = real_subjects(person, prefix=config.TEST_PATIENT_PREFIX)
    mrns = semi_join(live_mrns(person_alias, as_of), real, "person_id")
    with_mrn = attach_alias(mapped, mrns, "person_id", "mrn", F.lit(True))
    return attach_alias(with_mrn, live_csns(encntr_alias, as_of), "encntr_id", "csn", F.lit(True))


def merge_converted(recoded: DataFrame) -> DataFrame:
    """One row per output key; values joined with '; ' by result title then value."""
    return recoded.groupBy(*OUTPUT_KEYS).agg(
        ordered_text("epic_data_val", "; ", MERGE_ORDER).alias("epic_data_val")
    )


def convert_frames(
    events: DataFrame, person: DataFrame, person_alias: DataFrame, encntr_alias: DataFrame,
    lines: DataFrame, file_name: str, rules, as_of, days: int, recode_values: bool = True,
    visits: DataFrame | None = None,
) -> DataFrame:
    """A whole conversion over DataFrames; ``rules`` None keeps the raw values.

    ``visits`` restricts the conversion to forms of the given visits (used
    by the incremental job to recompute only what a batch touched).
    """
    mapped = mapped_results(events, lines, file_name, as_of, days, visits=visits)
    extracted = extract_patients(mapped, person, person_alias, encntr_alias, as_of)
    value = rc.recode(rules) if (recode_values and rules is not None) else F.col("result_val")
    return merge_converted(extracted.withColumn("epic_data_val", value)).select(*OUTPUT_COLUMNS)


def crosswalk_lines(spark: SparkSession, root: str, file_name: str, path: str | None = None,
                    quoted_breaks: bool = True) -> DataFrame:
    """Records of a crosswalk: from the CSV file at ``path``, else from the ``code_map_csv`` table."""
    if path is None:
        return Tables(spark, root).code_map_csv.filter(F.col("file_name") == file_name)
    return cw.lines_from_files(spark, path, quoted_breaks).withColumn("file_name", F.lit(file_name))


def _convert_tables(spark, root, file_name, rules, as_of, days, recode_values=True, crosswalk=None) -> DataFrame:
    t = Tables(spark, root)
    return convert_frames(
        t.clinical_event, t.person, t.person_alias, t.encntr_alias,
        crosswalk_lines(spark, root, file_name, crosswalk),
        file_name, rules, as_of, days, recode_values,
    )


def _run_tag(as_of) -> str:
    return temporal.to_datetime(as_of).strftime("%Y%m%dT%H%M%S")


def write_conversion(spark: SparkSession, converted: DataFrame, rejects: DataFrame,
                     out_dir: str, as_of) -> DataFrame:
    """Write a conversion's rows and its quarantined crosswalk lines for one run time.

    Each run has a folder of its own in both tables; writing the same run
    again replaces it, also with an empty result.  Returns the written rows,
    read back.
    """
    tag = _run_tag(as_of)
    converted.write.mode("overwrite").parquet(f"{out_dir}/converted/run={tag}")
    rejects.write.mode("overwrite").parquet(f"{out_dir}/rejects/run={tag}")
    return spark.read.schema(converted.schema).parquet(f"{out_dir}/converted/run={tag}")


def _convert_and_write(spark, root, label, file_name, rules, as_of, days, out_dir, crosswalk) -> DataFrame:
    as_of = temporal.resolve_as_of(spark, as_of)
    out_dir = out_dir or new_run_dir(spark, label)
    converted = _convert_tables(spark, root, file_name, rules, as_of, days, crosswalk=crosswalk)
    rejects = cw.crosswalk_rejects(crosswalk_lines(spark, root, file_name, crosswalk), file_name)
    return write_conversion(spark, converted, rejects, out_dir, as_of)


def convert_exam(spark: SparkSession, root: str, as_of=None, days: int = config.EXAM_DAYS,
                 out_dir: str | None = None,
                crosswalk: str | None = None) -> DataFrame:
    """Recent eye-exam results as target elements, exam rules, merged per key; written as a table."""
    return _convert_and_write(spark, root, "convert-exam", config.EXAM_MAP, rc.exam_rules(),
                              as_of, days, out_dir, crosswalk)


def convert_prescriptions(spark: SparkSession, root: str, as_of=None,
                          days: int = config.PRESCRIPTION_DAYS, out_dir: str | None = None,
                crosswalk: str | None = None) -> DataFrame:
    """Recent optical prescription results with the prescription rules; written as a table."""
    return _convert_and_write(spark, root, "convert-prescriptions", config.OPTICAL_RX_MAP,
                              rc.prescription_rules(), as_of, days, out_dir, crosswalk)


def convert_forms(spark: SparkSession, root: str, as_of=None, days: int = config.FORMS_DAYS,
                  out_dir: str | None = None,
                crosswalk: str | None = None) -> DataFrame:
    """A year of mapped form results through the forms crosswalk, prescription rules; written."""
    return _convert_and_write(spark, root, "convert-forms", config.FORMS_MAP,
                              rc.prescription_rules(), as_of, days, out_dir, crosswalk)


def exam_conversion(spark: SparkSession, root: str, as_of=None, days: int = config.EXAM_DAYS,
                    crosswalk: str | None = None) -> DataFrame:
    """The exam conversion without writing its rows, for reports built on it."""
    as_of = temporal.resolve_as_of(spark, as_of)
    return _convert_tables(spark, root, config.EXAM_MAP, rc.exam_rules(), as_of, days, crosswalk=crosswalk)


def forms_conversion(spark: SparkSession, root: str, as_of=None, days: int = config.FORMS_DAYS) -> DataFrame:
    """The forms conversion as a lazy DataFrame (nothing written)."""
    as_of = temporal.resolve_as_of(spark, as_of)
    return _convert_tables(spark, root, config.FORMS_MAP, rc.prescription_rules(), as_of, days)


def pivot_column(area, element, cui):
    """``area_element_cui`` with spaces and '/' in the area, spaces in the element and
    '#' in the concept id replaced by '_'; NULL if any part is NULL."""
    a = F.translate(area, " /", "__")
    e = F.translate(element, " ", "_")
    c = F.translate(cui, "#", "_")
    return F.concat(a, F.lit("_"), e, F.lit("_"), c)


def convert_exam_long(spark: SparkSession, root: str, as_of=None,
                      days: int = config.PIVOT_INPUT_DAYS, crosswalk: str | None = None) -> DataFrame:
    """Long pivot input: unrecoded merged exam values with one pivot column name per element.

    ``crosswalk`` is the path of a mapping file to use in place of the ``code_map_csv`` table.
    """
    as_of = temporal.resolve_as_of(spark, as_of)
    merged = _convert_tables(spark, root, config.EXAM_MAP, None, as_of, days, recode_values=False, crosswalk=crosswalk)
    return merged.select(
        "mrn", "csn", "result_datetime",
        pivot_column(F.col("epic_exam_area"), F.col("epic_data_element"), F.col("epic_cui"))
        .alias("pivot_column"),
        "epic_data_val",
    )


# ------------------------------------------------------------ scheduled run

CONVERSIONS = (
    ("exam", config.EXAM_MAP, "exam", config.EXAM_DAYS),
    ("prescriptions", config.OPTICAL_RX_MAP, "prescription", config.PRESCRIPTION_DAYS),
    ("forms", config.FORMS_MAP, "prescription", config.FORMS_DAYS),
)


def _rules(kind: str):
    return rc.exam_rules() if kind == "exam" else rc.prescription_rules()


def conversion_run(spark: SparkSession, root: str, as_of=None, out_dir: str | None = None,
                   crosswalk_dir: str | None = None) -> DataFrame:
    """One scheduled run of the three conversions, written as one table tagged by ``source``.

    The crosswalks come from the ``code_map_csv`` table or, if given, from the CSV files of
    ``crosswalk_dir``. Their rejected records are written beside the table. Writing the same run
    time again replaces that run only.
    """
    as_of = temporal.resolve_as_of(spark, as_of)
    out_dir = out_dir or new_run_dir(spark, "conversion-run")
    paths = {file_name: crosswalk_dir and f"{crosswalk_dir}/{file_name}" for _, file_name, *_ in CONVERSIONS}
    parts = [
        _convert_tables(spark, root, file_name, _rules(kind), as_of, days, crosswalk=paths[file_name])
        .select(F.lit(source).alias("source"), *OUTPUT_COLUMNS)
        for source, file_name, kind, days in CONVERSIONS
    ]
    lines = [crosswalk_lines(spark, root, name, path).select("file_name", "line_no", "line") for name, path in paths.items()]
    rejects = cw.crosswalk_rejects(reduce(DataFrame.unionByName, lines))
    return write_conversion(spark, reduce(DataFrame.unionByName, parts), rejects, out_dir, as_of)


def crosswalk_change_preview(spark: SparkSession, root: str, path: str, as_of=None) -> DataFrame:
    """What the exam conversion would give with the revised crosswalk file at ``path``.

    One row per key whose merged value would be 'added', 'removed' or 'changed'. Each line of the
    file is one record; malformed ones are written to the shared folder, not used.
    """
    as_of = temporal.resolve_as_of(spark, as_of)
    lines = staged(crosswalk_lines(spark, root, config.EXAM_MAP, path, quoted_breaks=False), "revised-crosswalk")
    cw.crosswalk_rejects(lines, config.EXAM_MAP).write.parquet(f"{new_run_dir(spark, 'revised-crosswalk-rejects')}")
    t = Tables(spark, root)
    revised = convert_frames(t.clinical_event, t.person, t.person_alias, t.encntr_alias, lines, config.EXAM_MAP,
                             rc.exam_rules(), as_of, config.EXAM_DAYS)
    both = exam_conversion(spark, root, as_of).withColumn("new", F.lit(False)).unionByName(revised.withColumn("new", F.lit(True)))
    # Merged values are never NULL, so NULL stands for an absent key. Grouping takes NULL parts of a key as equal.
    value = {side: F.max(F.when(F.col("new") == side, F.col("epic_data_val"))) for side in (False, True)}
    found = both.groupBy(*OUTPUT_KEYS).agg(value[False].alias("old_val"), value[True].alias("new_val"))
    change = F.when(F.col("old_val").isNull(), "added").when(F.col("new_val").isNull(), "removed").otherwise("changed")
    differing = found.filter(~F.col("old_val").eqNullSafe(F.col("new_val")))
    return differing.select(*OUTPUT_KEYS, change.alias("change"), "old_val", "new_val")


# ------------------------------------------------- checks and uses of a run

def conversion_lineage(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Every charted result and crosswalk line behind the converted values of the three conversions.

    One row per item before merging: the key of the converted row it goes into, the result as
    charted, the crosswalk's ``line_no`` and the recoded value, which may be NULL.
    """
    as_of = temporal.resolve_as_of(spark, as_of)
    t = Tables(spark, root)
    parts = []
    for source, file_name, kind, days in CONVERSIONS:
        good = cw.usable_mappings(cw.load_crosswalk(t.code_map_csv, file_name)).select(*MAPPING_COLUMNS, "line_no")
        flat = flatten_event_tree_frames(t.clinical_event, as_of, days, mapping=good)
        items = extract_patients(map_results(flat, good), t.person, t.person_alias, t.encntr_alias, as_of)
        parts.append(items.select(
            F.lit(source).alias("source"), *OUTPUT_KEYS, "event_id", "event_cd", "result_title", "result_val", "line_no",
            rc.recode(_rules(kind)).alias("recoded_val")))
    return reduce(DataFrame.unionByName, parts)


def conversion_held_back(spark: SparkSession, root: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """Rows of a conversion run whose target takes a 0-or-1 flag but whose value is neither.

    The rows that pass are written to ``out_dir/passed``, the others to ``out_dir/held_back``.
    """
    out_dir = out_dir or new_run_dir(spark, "checked-run")
    converted = conversion_run(spark, root, as_of)
    target = ["epic_exam_area", "epic_data_element", "epic_cui"]
    sources = F.create_map(*[F.lit(x) for source, file_name, *_ in CONVERSIONS for x in (file_name, source)])
    flags = cw.usable_mappings(cw.load_crosswalk(Tables(spark, root).code_map_csv)).filter("epic_format = '0 or 1'").select(
        sources[F.col("file_name")].alias("_source"), *[F.col(c).alias(f"_{c}") for c in target]).distinct()
    same = (F.col("source") == F.col("_source")) & reduce(
        lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in target])
    checked = converted.join(flags, same, "left").withColumn(
        "_held", F.col("_source").isNotNull() & ~F.col("epic_data_val").isin("0", "1"))
    for name, rows in (("passed", checked.filter(~F.col("_held"))), ("held_back", checked.filter("_held"))):
        rows.select(*converted.columns).write.mode("errorifexists").parquet(f"{out_dir}/{name}")
    return spark.read.schema(converted.schema).parquet(f"{out_dir}/held_back")


def latest_patient_values(spark: SparkSession, root: str, as_of=None, days: int = config.FORMS_DAYS) -> DataFrame:
    """The latest non-empty converted value of each target element per patient, and how many there were.

    Values of the same time come from the visit with the smallest number.
    """
    as_of = temporal.resolve_as_of(spark, as_of)
    parts = [
        _convert_tables(spark, root, file_name, _rules(kind), as_of, days).withColumn("source", F.lit(source))
        for source, file_name, kind, _ in CONVERSIONS]
    rows = reduce(DataFrame.unionByName, parts).filter("epic_data_val <> ''")
    # The earliest by time counted backwards is the latest; csn settles ties in code-point order.
    order = F.struct((-F.unix_micros(F.col("result_datetime").cast("timestamp"))).alias("back"), "csn")
    picked = F.min_by(F.struct("csn", "result_datetime", "epic_data_val"), order)
    keys = ["source", "mrn", "epic_exam_area", "epic_data_element", "epic_cui"]
    return rows.groupBy(*keys).agg(picked.alias("latest"), F.count("*").alias("n_values")).select(*keys, "latest.*", "n_values")


# ------------------------------------------------------------------- audit

AUDIT_STAGES = ("flattened", "unmapped", "mapped", "excluded_patient", "no_mrn", "no_csn",
                "extracted", "output")


def conversion_audit(spark: SparkSession, root: str, as_of=None, file: str = config.EXAM_MAP,
                     days: int = config.EXAM_DAYS) -> DataFrame:
    """Rows surviving each stage of one conversion and rows dropped per reason.

    The tree is flattened once and written down.  Each row carries the number of
    crosswalk rows it matches, whether its patient is excluded and how many
    live record and visit numbers it has; the stage counts are sums of
    those weights.
    """
    as_of = temporal.resolve_as_of(spark, as_of)
    t = Tables(spark, root)
    mapping = usable_crosswalk(t.code_map_csv, file)
    flat = staged(flatten_event_tree_frames(t.clinical_event, as_of, days), "flattened")
    mult = mapping.groupBy(
        F.col("cerner_form").alias("form_name"), F.col("cerner_section").alias("section_name"),
        F.col("event_code").alias("event_cd"),
    ).agg(F.count(F.lit(1)).alias("n_map"))
    real = real_subjects(t.person, prefix=config.TEST_PATIENT_PREFIX).withColumn("real_patient", F.lit(True))
    mrns = live_mrns(t.person_alias, as_of).groupBy("person_id").agg(F.count(F.lit(1)).alias("n_mrn"))
    csns = live_csns(t.encntr_alias, as_of).groupBy("encntr_id").agg(F.count(F.lit(1)).alias("n_csn"))
    rows = (
        flat.join(mult, ["form_name", "section_name", "event_cd"], "left")
        .join(real.join(mrns, "person_id", "left"), "person_id", "left")
        .join(csns, "encntr_id", "left")
    )
    w = F.coalesce(F.col("n_map"), F.lit(0))
    kept = F.col("real_patient").isNotNull()
    has_mrn = F.col("n_mrn").isNotNull()
    has_csn = F.col("n_csn").isNotNull()
    zero = F.lit(0).cast("bigint")
    counts = rows.agg(
        F.count(F.lit(1)).alias("flattened"),
        F.count(F.when(F.col("n_map").isNull(), 1)).alias("unmapped"),
        F.coalesce(F.sum(w), zero).alias("mapped"),
        F.coalesce(F.sum(F.when(~kept, w)), zero).alias("excluded_patient"),
        F.coalesce(F.sum(F.when(kept & ~has_mrn, w)), zero).alias("no_mrn"),
        F.coalesce(F.sum(F.when(kept & has_mrn & ~has_csn, w)), zero).alias("no_csn"),
        F.coalesce(F.sum(F.when(kept & has_mrn & has_csn, w * F.col("n_mrn") * F.col("n_csn"))), zero)
        .alias("extracted"),
    )
    stages = counts.select(
        F.explode(F.array(*[
            F.struct(F.lit(s).alias("stage"), F.col(s).cast("bigint").alias("n_rows"))
            for s in AUDIT_STAGES[:-1]
        ])).alias("s")
    ).select("s.*")
    # Merging gives one row per key, whatever the values.
    extracted = extract_patients(map_results(flat, mapping), t.person, t.person_alias, t.encntr_alias, as_of)
    output = extracted.select(*OUTPUT_KEYS).distinct().agg(F.lit("output").alias("stage"), F.count(F.lit(1)).alias("n_rows"))
    return stages.unionByName(output)


# --------------------------------------------------------- reference SQL

FLATTEN_CTE_SQL = """
live AS (
  SELECT * FROM clinical_event
  WHERE valid_until_dt_tm > {midnight} AND result_status_cd IN ({statuses})
),
flat AS (
  SELECT f.person_id, f.encntr_id, f.event_title_text AS form_name, s.event_title_text AS section_name,
         r.event_id, r.event_cd, r.event_title_text AS result_title, r.result_val,
         r.verified_dt_tm AS result_datetime
  FROM live f
  JOIN live s ON s.parent_event_id = f.event_id AND s.event_id <> f.event_id
  JOIN live r ON r.parent_event_id = s.event_id
  WHERE f.event_end_dt_tm >= {form_from}
)"""

CURRENT_EVENT_VERSIONS_SQL = """
SELECT * FROM clinical_event
WHERE valid_until_dt_tm > {midnight} AND result_status_cd IN ({statuses})"""

FLATTEN_EVENT_TREE_SQL = "WITH " + FLATTEN_CTE_SQL + "\nSELECT * FROM flat"

# Mapped results of one crosswalk file, before patient filters.
MAPPED_CTE_SQL = CROSSWALK_PARSE_SQL + "," + FLATTEN_CTE_SQL + """,
xw AS (
  SELECT * FROM xw_parsed
  WHERE reason IS NULL AND file_name = '{file}'
    AND event_code IS NOT NULL AND epic_data_element IS NOT NULL
),
mapped AS (
  SELECT flat.*, xw.epic_exam_area, xw.epic_data_element, xw.epic_cui, xw.epic_format
  FROM flat JOIN xw
    ON flat.event_cd = xw.event_code AND flat.form_name = xw.cerner_form
   AND flat.section_name = xw.cerner_section
)"""

# The full conversion: patient filters, identifiers, recoding, merge.
CONVERTED_CTE_SQL = MAPPED_CTE_SQL + """,
extracted AS (
  SELECT m.*, pa.alias AS mrn, ea.alias AS csn
  FROM mapped m
  JOIN person p ON p.person_id = m.person_id
  JOIN person_alias pa ON pa.person_id = m.person_id
  JOIN encntr_alias ea ON ea.encntr_id = m.encntr_id
  WHERE p.name_last_key IS NOT NULL AND NOT starts_with(p.name_last_key, 'SYSTEMTEST')
    AND pa.person_alias_type_cd = 10 AND pa.alias_pool_cd = 3110551 AND pa.active_ind = 1
    AND pa.end_effective_dt_tm > {midnight}
    AND ea.encntr_alias_type_cd = 1077 AND ea.end_effective_dt_tm > {midnight}
),
recoded AS (
  SELECT *, {recode} AS epic_data_val FROM extracted
),
converted AS (
  SELECT mrn, csn, result_datetime, epic_exam_area, epic_data_element, epic_cui,
         coalesce(string_agg(epic_data_val, '; ' ORDER BY result_title ASC NULLS LAST,
                             epic_data_val ASC NULLS LAST), '') AS epic_data_val
  FROM recoded
  GROUP BY mrn, csn, result_datetime, epic_exam_area, epic_data_element, epic_cui
)"""

CONVERT_SQL = "WITH " + CONVERTED_CTE_SQL + "\nSELECT * FROM converted"

RECODE_EXAM_VALUES_SQL = "WITH " + MAPPED_CTE_SQL + """
SELECT event_id, result_title, epic_data_element, result_val, {recode} AS epic_data_val FROM mapped"""

RECODE_PRESCRIPTION_VALUES_SQL = "WITH " + MAPPED_CTE_SQL + """
SELECT event_id, form_name, result_title, epic_data_element, result_val,
       {recode} AS epic_data_val FROM mapped"""

CONVERT_EXAM_LONG_SQL = "WITH " + CONVERTED_CTE_SQL + """
SELECT mrn, csn, result_datetime,
       replace(replace(epic_exam_area, ' ', '_'), '/', '_') || '_' || replace(epic_data_element, ' ', '_')
         || '_' || replace(epic_cui, '#', '_') AS pivot_column,
       epic_data_val
FROM converted"""

CONVERSION_RUN_SQL = """
SELECT 'exam' AS source, * FROM ({exam})
UNION ALL SELECT 'prescriptions' AS source, * FROM ({prescriptions})
UNION ALL SELECT 'forms' AS source, * FROM ({forms})"""

CONVERSION_AUDIT_SQL = "WITH " + MAPPED_CTE_SQL + """,
pairs AS (
  SELECT m.*,
         (p.person_id IS NULL OR p.name_last_key IS NULL OR starts_with(p.name_last_key, 'SYSTEMTEST'))
           AS excluded,
         (SELECT count(*) FROM person_alias pa WHERE pa.person_id = m.person_id
            AND pa.person_alias_type_cd = 10 AND pa.alias_pool_cd = 3110551 AND pa.active_ind = 1
            AND pa.end_effective_dt_tm > {midnight}) AS n_mrn,
         (SELECT count(*) FROM encntr_alias ea WHERE ea.encntr_id = m.encntr_id
            AND ea.encntr_alias_type_cd = 1077 AND ea.end_effective_dt_tm > {midnight}) AS n_csn
  FROM mapped m LEFT JOIN person p ON p.person_id = m.person_id
),
unmapped AS (
  SELECT * FROM flat f WHERE NOT EXISTS (
    SELECT 1 FROM xw WHERE xw.event_code = f.event_cd AND xw.cerner_form = f.form_name
      AND xw.cerner_section = f.section_name)
),
output AS ({converted_sql})
SELECT 'flattened' AS stage, (SELECT count(*) FROM flat) AS n_rows
UNION ALL SELECT 'unmapped', (SELECT count(*) FROM unmapped)
UNION ALL SELECT 'mapped', (SELECT count(*) FROM pairs)
UNION ALL SELECT 'excluded_patient', (SELECT count(*) FROM pairs WHERE excluded)
UNION ALL SELECT 'no_mrn', (SELECT count(*) FROM pairs WHERE NOT excluded AND n_mrn = 0)
UNION ALL SELECT 'no_csn', (SELECT count(*) FROM pairs WHERE NOT excluded AND n_mrn > 0 AND n_csn = 0)
UNION ALL SELECT 'extracted', (SELECT coalesce(sum(n_mrn * n_csn), 0) FROM pairs WHERE NOT excluded)
UNION ALL SELECT 'output', (SELECT count(*) FROM output)"""
