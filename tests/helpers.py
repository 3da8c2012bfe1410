"""Small helpers for building source tables in a test folder."""

import datetime as dt

EVENT_SCHEMA = (
    "clinical_event_id bigint, event_id bigint, parent_event_id bigint, person_id bigint, "
    "encntr_id bigint, event_cd bigint, event_title_text string, result_val string, "
    "result_status_cd bigint, event_end_dt_tm timestamp_ntz, verified_dt_tm timestamp_ntz, "
    "valid_until_dt_tm timestamp_ntz, updt_dt_tm timestamp_ntz"
)
PERSON_SCHEMA = "person_id bigint, name_last_key string, name_first_key string, birth_dt_tm timestamp_ntz, active_ind int"
PERSON_ALIAS_SCHEMA = (
    "person_alias_id bigint, person_id bigint, alias string, person_alias_type_cd bigint, "
    "alias_pool_cd bigint, active_ind int, end_effective_dt_tm timestamp_ntz"
)
ENCNTR_ALIAS_SCHEMA = (
    "encntr_alias_id bigint, encntr_id bigint, alias string, encntr_alias_type_cd bigint, "
    "active_ind int, end_effective_dt_tm timestamp_ntz"
)
LINES_SCHEMA = "file_name string, line_no int, line string"

OPEN = dt.datetime(2100, 12, 31)
AS_OF = "2026-06-15 08:30:00"
HEADER = ("cerner_form,cerner_section,cerner_event_display,cerner_event_code,epic_exam_area,"
          "epic_data_element,epic_cui,epic_format,comment")


def ts(text):
    return dt.datetime.fromisoformat(text)


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def crosswalk_lines(file_name, lines):
    return [(file_name, 1, HEADER)] + [(file_name, i + 2, line) for i, line in enumerate(lines)]
