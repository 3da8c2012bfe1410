"""Reference SQL of the plans, rendered for one run time.

Each plan module keeps its SQL beside its code; this module fills in the
run-time literals and composes the SQL of plans built on other plans (for
example reports over the exam conversion).  The SQL is written for DuckDB
over views named after the source tables and is used to test the Spark
plans against an independent formulation.
"""

from __future__ import annotations

import datetime as dt

from chartwise import config
from chartwise.functions import recode as rc
from chartwise.functions import temporal
from chartwise.plans import conversion as cv
from chartwise.plans import crosswalks as xc
from chartwise.plans import event_quality as eq
from chartwise.plans import exam_reports as er
from chartwise.plans import pivots as pv
from chartwise.plans import staff as st
from chartwise.plans.sqltext import render, run_params
from chartwise.sources import crosswalk as cw
from chartwise.streaming.event_versions import STREAM_CURRENT_EVENT_VERSIONS_SQL
from chartwise.streaming.session_counts import STREAM_SESSION_COUNTS_SQL


def _convert(file: str, rules, days: int, as_of=None) -> str:
    return render(cv.CONVERT_SQL, file=file, recode=rc.recode_sql(rules) if rules else "result_val",
                  **run_params(as_of, days=days))


def _with(prefix_sql: str, body: str) -> str:
    """Prepend CTEs to a statement that may itself start with WITH."""
    body = body.strip()
    if body.upper().startswith("WITH "):
        return prefix_sql + ",\n" + body[5:]
    return prefix_sql + "\n" + body


def _over_converted(body: str, days: int, as_of=None) -> str:
    prefix = render("WITH " + cv.CONVERTED_CTE_SQL, file=config.EXAM_MAP,
                    recode=rc.recode_sql(rc.exam_rules()), **run_params(as_of, days=days))
    return _with(prefix, body)


def _over_long(body: str, as_of=None) -> str:
    long_sql = render(cv.CONVERT_EXAM_LONG_SQL, file=config.EXAM_MAP, recode="result_val",
                      **run_params(as_of, days=config.PIVOT_INPUT_DAYS))
    return _with("WITH long AS (" + long_sql + ")", body)


def _staff(template: str, as_of=None, **extra) -> str:
    params = run_params(as_of, days=14, months=config.IDLE_MONTHS)
    params.update(issuer=config.CLINICAL_ISSUER, role_prefix=config.ROLE_PREFIX,
                  limit=config.NEVER_ACTIVE_LIMIT, prefix=config.EXTENSION_PREFIX)
    params.update(extra)
    return render(template, **params)


def reference_sql(name: str, as_of=None, **extra) -> str:
    """Rendered reference SQL of plan ``name`` with its default parameters."""
    p30 = run_params(as_of, days=config.EXAM_DAYS)
    exam = rc.recode_sql(rc.exam_rules())
    rx = rc.recode_sql(rc.prescription_rules())
    if name == "load_crosswalk":
        return render(cw.LOAD_CROSSWALK_SQL, file=config.EXAM_MAP)
    if name == "crosswalk_rejects":
        return render(cw.CROSSWALK_REJECTS_SQL, file=config.EXAM_MAP)
    if name == "crosswalk_targets":
        return xc.CROSSWALK_TARGETS_SQL
    if name == "crosswalk_conflicts":
        return xc.CROSSWALK_CONFLICTS_SQL
    if name == "event_code_usage":
        return xc.EVENT_CODE_USAGE_SQL
    if name == "crosswalk_unused_rows":
        return render(xc.CROSSWALK_UNUSED_ROWS_SQL, file=config.EXAM_MAP, **p30)
    if name == "unmapped_results":
        return render(xc.UNMAPPED_RESULTS_SQL, file=config.EXAM_MAP, **p30)
    if name == "current_event_versions":
        return render(cv.CURRENT_EVENT_VERSIONS_SQL, **p30)
    if name == "flatten_event_tree":
        return render(cv.FLATTEN_EVENT_TREE_SQL, **p30)
    if name == "recode_exam_values":
        return render(cv.RECODE_EXAM_VALUES_SQL, file=config.EXAM_MAP, recode=exam, **p30)
    if name == "recode_prescription_values":
        return render(cv.RECODE_PRESCRIPTION_VALUES_SQL, file=config.OPTICAL_RX_MAP, recode=rx,
                      **run_params(as_of, days=config.PRESCRIPTION_DAYS))
    if name == "convert_exam":
        return _convert(config.EXAM_MAP, rc.exam_rules(), config.EXAM_DAYS, as_of)
    if name == "convert_prescriptions":
        return _convert(config.OPTICAL_RX_MAP, rc.prescription_rules(), config.PRESCRIPTION_DAYS, as_of)
    if name == "convert_forms":
        return _convert(config.FORMS_MAP, rc.prescription_rules(), config.FORMS_DAYS, as_of)
    if name == "convert_exam_long":
        return render(cv.CONVERT_EXAM_LONG_SQL, file=config.EXAM_MAP, recode="result_val",
                      **run_params(as_of, days=config.PIVOT_INPUT_DAYS))
    if name == "conversion_run":
        return cv.CONVERSION_RUN_SQL.format(
            exam=reference_sql("convert_exam", as_of),
            prescriptions=reference_sql("convert_prescriptions", as_of),
            forms=reference_sql("convert_forms", as_of),
        )
    if name == "conversion_audit":
        return render(cv.CONVERSION_AUDIT_SQL, file=config.EXAM_MAP,
                      converted_sql=reference_sql("convert_exam", as_of), **p30)
    if name == "exam_normal_rates":
        return _over_converted(er.EXAM_NORMAL_RATES_SQL, er.YEAR_DAYS, as_of)
    if name == "patient_exam_timeline":
        return _over_converted(er.PATIENT_EXAM_TIMELINE_SQL, er.YEAR_DAYS, as_of)
    if name == "conversion_changes":
        t = temporal.resolve_as_of(None, as_of)
        before = render(cv.CONVERT_SQL, file=config.EXAM_MAP, recode=exam,
                        **run_params(t - dt.timedelta(days=1), days=config.EXAM_DAYS))
        return _over_converted("WITH before AS (" + before + ")\n" + er.CONVERSION_CHANGES_SQL,
                               config.EXAM_DAYS, as_of)
    if name == "near_miss_normal_texts":
        prefix = render("WITH " + cv.MAPPED_CTE_SQL, file=config.EXAM_MAP, **p30)
        return _with(prefix, render(er.NEAR_MISS_NORMAL_TEXTS_SQL, recode=exam,
                                    phrase=er.normal_phrase_sql()))
    if name == "convert_exam_wide_cells":
        return _over_long(pv.CONVERT_EXAM_WIDE_CELLS_SQL, as_of)
    if name == "pivot_name_list":
        return _over_long(pv.PIVOT_NAME_LIST_SQL, as_of)
    if name == "pivot_name_order":
        return _over_long(pv.PIVOT_NAME_ORDER_SQL, as_of)
    event_sql = {
        "orphan_events": eq.ORPHAN_EVENTS_SQL,
        "duplicate_event_rows": eq.DUPLICATE_EVENT_ROWS_SQL,
        "dedupe_clinical_events": eq.DEDUPE_CLINICAL_EVENTS_SQL,
        "event_correction_history": eq.EVENT_CORRECTION_HISTORY_SQL,
        "late_charting": eq.LATE_CHARTING_SQL,
        "form_volume_by_month": eq.FORM_VOLUME_BY_MONTH_SQL,
        "distinct_cell_values": eq.DISTINCT_CELL_VALUES_SQL,
        "validate_packed_timestamps": eq.VALIDATE_PACKED_TIMESTAMPS_SQL,
        "event_tree_roots": eq.EVENT_TREE_ROOTS_SQL,
        "patient_mrn_conflicts": eq.PATIENT_MRN_CONFLICTS_SQL,
        "visit_csn_conflicts": eq.VISIT_CSN_CONFLICTS_SQL,
    }
    if name in event_sql:
        return render(event_sql[name], late_days=7, **p30)
    staff_sql = {
        "staff_latest_profile": st.STAFF_LATEST_PROFILE_SQL,
        "staff_current_role": st.STAFF_CURRENT_ROLE_SQL,
        "staff_idle": st.STAFF_IDLE_SQL,
        "staff_never_active": st.STAFF_NEVER_ACTIVE_SQL,
        "staff_extensions": st.STAFF_EXTENSIONS_SQL,
        "staff_open_positions": st.STAFF_OPEN_POSITIONS_SQL,
        "staff_last_session": st.STAFF_LAST_SESSION_SQL,
        "session_activity_by_role": st.SESSION_ACTIVITY_BY_ROLE_SQL,
        "staff_idle_by_role": st.STAFF_IDLE_BY_ROLE_SQL,
        "username_link_audit": st.USERNAME_LINK_AUDIT_SQL,
        "extension_audit": st.EXTENSION_AUDIT_SQL,
        "shared_extensions": st.SHARED_EXTENSIONS_SQL,
        "role_version_ties": st.ROLE_VERSION_TIES_SQL,
        "staff_extract_coverage": st.STAFF_EXTRACT_COVERAGE_SQL,
        "assignments_in_effect": st.ASSIGNMENTS_IN_EFFECT_SQL,
        "assignments_starting_soon": st.ASSIGNMENTS_STARTING_SOON_SQL,
        "accounts_without_link": st.ACCOUNTS_WITHOUT_LINK_SQL,
        "session_user_mismatch": st.SESSION_USER_MISMATCH_SQL,
        "staff_without_profile": st.STAFF_WITHOUT_PROFILE_SQL,
        "staff_role_history": st.STAFF_ROLE_HISTORY_SQL,
        "staff_account_clusters": st.STAFF_ACCOUNT_CLUSTERS_SQL,
    }
    if name in staff_sql:
        return _staff(staff_sql[name], as_of)
    if name == "stream_session_counts":
        return STREAM_SESSION_COUNTS_SQL
    if name == "stream_current_event_versions":
        return STREAM_CURRENT_EVENT_VERSIONS_SQL
    if name == "incremental_convert_exam":
        return reference_sql("convert_exam", as_of)
    if name == "staff_assignments":
        return _staff(st.STAFF_ASSIGNMENTS_SQL, as_of, limit=config.ASSIGNMENT_LIMIT, **extra)
    raise KeyError(f"no reference SQL for {name!r}")
