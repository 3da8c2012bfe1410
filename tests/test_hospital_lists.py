"""Beds, admissions and form fields on small tables made up for the tests."""

from chartwise.plans.admissions import admissions_without_coverage, upcoming_admissions
from chartwise.plans.facility import bed_attributes_frames
from chartwise.plans.forms import form_catalog_frames
from tests.helpers import AS_OF, ts, write


def test_beds_merge_open_attributes(spark):
    ended, now = ts("2026-01-01"), ts("2025-01-01")
    bed = lambda i, name, attributes, kind="Bed", floor="1st Floor": (i, kind, "H", "B", floor, "U", "R", name, 1, False, attributes)
    rows = [
        bed(1, "a", [("Tele", now, None), ("Crib", now, None), ("Old", now, ended)]), bed(2, "b", None),
        bed(3, "c", [("Old", now, ended)]), bed(4, "d", None, "bed"), bed(5, "e", None, floor="2nd Floor"), bed(6, "b", []),
    ]
    schema = ("location_id long, location_type string, institution_display string, building_display string, "
              "floor_display string, unit_display string, room_display string, bed_display string, active_ind int, "
              "delete_ind boolean, attributes array<struct<display: string, start_dttm: timestamp_ntz, end_dttm: timestamp_ntz>>")
    got = [(r.bed, r.location_attributes) for r in bed_attributes_frames(spark.createDataFrame(rows, schema)).collect()]
    assert got == [("a", "Crib, Tele"), ("b", "")]


def test_admissions_with_and_without_coverage(spark, table_dir):
    soon, past, later = ts("2026-06-20T10:00"), ts("2026-06-01"), ts("2027-01-01")
    plan = lambda line, term: (line, 10 + line, ("payer", past, term))
    visit = lambda i, coverages, account=5, patient=("m1", past), when=soon: (i, i, account, "2", when, 1, patient, coverages)
    rows = [
        visit(1, [plan(1, None), plan(2, later), plan(3, None)]), visit(2, [plan(1, past), plan(2, ts("2026-06-10"))]),
        visit(3, None), visit(4, [plan(3, None)]), visit(5, None, account=None), visit(6, [plan(1, None)], patient=None),
        visit(7, [(1, 11, None)]), visit(8, [plan(1, None)], when=later), visit(9, [], patient=None),
    ]
    write(spark, table_dir, "pat_enc_hsp", rows,
          "pat_enc_csn_id long, pat_id long, hsp_account_id long, adt_pat_class_c string, exp_admission_time timestamp_ntz, "
          "admit_conf_stat_c int, patient struct<pat_mrn_id: string, birth_date: timestamp_ntz>, coverages array<struct<line: int, "
          "coverage_id: long, plan: struct<payor_name: string, eff_date: timestamp_ntz, term_date: timestamp_ntz>>>")
    assert [r.pat_enc_csn_id for r in upcoming_admissions(spark, table_dir, AS_OF).collect()] == [1, 1]
    bare = {r.pat_enc_csn_id: (r.reason, r.last_term_date) for r in admissions_without_coverage(spark, table_dir, AS_OF).collect()}
    assert bare == {2: ("ended", ts("2026-06-10")), 3: ("no_coverage", None), 4: ("no_coverage", None),
                    5: ("no_account", None), 7: ("no_coverage", None), 9: ("no_coverage", None)}


def test_form_fields_follow_matching_links(spark):
    old, open_ = ts("2020-01-01"), ts("2100-12-31")
    forms = spark.createDataFrame(
        [(1, 7, 1, 1, " Optical Rx ", "Optical Rx v2", old, open_), (1, 8, 1, 1, "Ended", "Optical Rx v1", old, ts("2025-01-01")),
         (1, 7, 0, 1, "Unlinked", "Optical Rx", old, open_)],
        "dcp_form_instance_id long, dcp_section_ref_id long, active_ind int, form_active_ind int, form_description string, "
        "form_definition string, form_beg_dt_tm timestamp_ntz, form_end_dt_tm timestamp_ntz")
    field = lambda kind, parent, merge, cd: (7, "Lens ", "lens", 1, old, open_, 1, kind, parent, merge, 90, cd, "Sphere", "sph")
    inputs = spark.createDataFrame(
        [field(4, "DCP_INPUT_REF", "DISCRETE_TASK_ASSAY", 55), field(1, "DCP_INPUT_REF", "DISCRETE_TASK_ASSAY", 56),
         field(4, "OTHER", "DISCRETE_TASK_ASSAY", 57), field(4, "DCP_INPUT_REF", "OTHER", 58)],
        "dcp_section_ref_id long, section_description string, section_definition string, section_active_ind int, "
        "section_beg_dt_tm timestamp_ntz, section_end_dt_tm timestamp_ntz, input_active_ind int, input_type int, "
        "parent_entity_name string, merge_name string, merge_id long, event_cd long, event_display string, mnemonic string")
    got = [tuple(r) for r in form_catalog_frames(forms, inputs, AS_OF).collect()]
    assert got == [("Optical Rx", "Optical Rx v2", "Lens", "lens", "Sphere", 55, 90, "sph")]
