"""Form catalog: the fields of each active form, reached through input links.

A form version lists its sections; a section version lists its inputs and what they record. Forms
and sections must be active and effective at the run time, inputs active and not mere layout, and
a link counts only where its parent and target names match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.functions import temporal
from chartwise.functions.temporal import ts_lit
from chartwise.sources.tables import Tables

# Input types that carry no charted value (labels and layout elements).
LAYOUT_INPUT_TYPES = (0, 1, 21)
INPUT_LINK = "DCP_INPUT_REF"
ASSAY_LINK = "DISCRETE_TASK_ASSAY"


def form_catalog_frames(forms: DataFrame, inputs: DataFrame, as_of, prefix: str = "Optical Rx") -> DataFrame:
    at = ts_lit(as_of)
    live_forms = forms.filter(
        (F.col("active_ind") == 1) & (F.col("form_active_ind") == 1)
        & (F.col("form_beg_dt_tm") < at) & (F.col("form_end_dt_tm") > at)
        & F.col("form_definition").startswith(prefix)
    ).select("dcp_section_ref_id", F.trim("form_description").alias("form_name"),
             F.trim("form_definition").alias("form_def"))
    fields = inputs.filter(
        (F.col("section_active_ind") == 1) & (F.col("section_beg_dt_tm") < at) & (F.col("section_end_dt_tm") > at)
        & (F.col("input_active_ind") == 1) & ~F.col("input_type").isin(*LAYOUT_INPUT_TYPES)
        & (F.col("parent_entity_name") == INPUT_LINK) & (F.col("merge_name") == ASSAY_LINK) & (F.col("merge_id") > 0)
    ).select(
        "dcp_section_ref_id", F.trim("section_description").alias("section"),
        F.trim("section_definition").alias("section_def"), F.col("event_display").alias("event_code_display"),
        "event_cd", F.col("merge_id").alias("task_assay_cd"), F.col("mnemonic").alias("dta_mnemonic"),
    )
    columns = ["form_name", "form_def", "section", "section_def", "event_code_display", "event_cd",
               "task_assay_cd", "dta_mnemonic"]
    return live_forms.join(fields, "dcp_section_ref_id").select(*columns).orderBy(
        *[F.col(c).asc_nulls_last() for c in columns])


def form_catalog(spark: SparkSession, root: str, as_of=None, prefix: str = "Optical Rx") -> DataFrame:
    """Fields of each active form whose definition starts with ``prefix``, sorted by form and section."""
    as_of = temporal.resolve_as_of(spark, as_of)
    t = Tables(spark, root)
    return form_catalog_frames(t.form_section, t.section_input, as_of, prefix)
