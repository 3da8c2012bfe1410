"""Staff reports on a hand-made directory: version ties, namesakes, missing profiles and exact cutoffs."""

import pytest

from chartwise.plans import staff
from chartwise.streaming.session_counts import maintain_session_counts
from helpers import AS_OF, ts, write

LONG_AGO = ts("2020-01-01 00:00:00")
SEEN = ts("2026-01-01 00:00:00")
# Nine months before the run time, to the second.
CUTOFF = ts("2025-09-15 08:30:00")


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("staff"))
    people = [  # person_id, name, username, active
        (1, "Ames, Ann", "ANN", 1), (2, "Ames, Ann", "ANN2", 1), (3, "Boyd, Bea", "BEA", 1), (4, "Cole, Cy", "CY", 1),
        (5, "Dunn, Di", "di", 1), (6, "Eads, Ed", None, 1), (7, "Ford, Flo", "FLO ", 1), (8, "Gray, Gus", "GUS", 0),
        (9, "Hale, Hy", "HY", 1),
    ]
    write(spark, folder, "prsnl", [(i, n, u, a, 1, 0, 1, LONG_AGO, LONG_AGO, SEEN) for i, n, u, a in people],
          "person_id bigint, name_full_formatted string, username string, active_ind int, position_cd bigint, "
          "physician_ind int, contributor_system_cd bigint, create_dt_tm timestamp_ntz, "
          "active_status_dt_tm timestamp_ntz, ods_update_dt_tm timestamp_ntz")
    accounts = ["ann", "ann2", "bea", "cy", "di", "gus", "hy"]
    write(spark, folder, "personnel", [(a, a == "gus") for a in accounts], "personnel_id string, delete_ind boolean")
    names = {"ann": "ANN", "ann2": "ANN2", "bea": "BEA", "cy": "CY", "di": "DI", "gus": "GUS"}
    aliases = [(a, n, "USERNAME", "EHR_MAIN") for a, n in names.items()] + [("ann", "ANN", "USERNAME", "EHR_MAIN")]
    aliases += [("hy", "HY", "USERNAME", "DIRECTORY"), ("bea", "BEA", "USERNAME", "DIRECTORY")]
    write(spark, folder, "personnel_alias", aliases,
          "personnel_id string, alias_id string, alias_context string, alias_issuer string")
    roles = [  # account, role_id, name, version, extract
        ("ann", "r1", "CONNECT RN", 1, SEEN), ("ann", "r9", "CONNECT MD", 2, LONG_AGO), ("ann", "r5", "CONNECT PA", 2, SEEN),
        ("ann", "r4", "CONNECT NP", 2, SEEN), ("ann2", "r1", "CONNECT RN", 1, SEEN), ("bea", "r1", "CONNECT RN", 1, SEEN),
        ("cy", "r2", None, 1, SEEN), ("gus", "r1", "CONNECT RN", 1, SEEN), ("hy", "r1", "CONNECT RN", 1, SEEN),
    ]
    write(spark, folder, "personnel_role", [(a, i, n, "s", x, x, v) for a, i, n, v, x in roles] * 2,
          "personnel_id string, role_id string, role_name string, rpt_ssid string, rpt_extract_dttm timestamp_ntz, "
          "rpt_last_processed_dttm timestamp_ntz, rpt_version bigint")
    profiles = [  # account, profile id, extension, entry, version
        ("ann", "p-old", "5550000001", "e1", 1), ("ann", "p-ann", "5550000002", "e2", 2), ("ann2", "p-ann2", "12345", "e3", 1),
        ("bea", "p-bea", "5550000003", "e4", 1), ("cy", None, None, "e5", 1), ("gus", "p-gus", "5550000004", "e6", 1),
    ]
    write(spark, folder, "connect_profile", [(a, p, x, e, "s", SEEN, SEEN, v) for a, p, x, e, v in profiles],
          "personnel_id string, ccmp_id string, extension string, directory_entry_id string, rpt_ssid string, "
          "rpt_extract_dttm timestamp_ntz, rpt_last_processed_dttm timestamp_ntz, rpt_version bigint")
    sessions = [("s1", "p-ann", CUTOFF), ("s1", "p-ann", CUTOFF), ("s2", "p-ann2", ts("2025-09-15 08:30:01")),
                ("s3", "P-BEA", SEEN), ("s4", None, SEEN), ("s5", "p-old", SEEN)]
    write(spark, folder, "connect_session", sessions, "session_id string, user_id string, create_dttm timestamp_ntz")
    held = [("ann", "c1", "Charge", "2026-06-15 08:30:00", None), ("ann", "c2", "Triage", "2026-06-01 00:00:00", "2026-06-15 08:30:00"),
            ("ann", "c3", "Float", "2026-06-01 00:00:00", "2026-06-10 00:00:00"), ("ann", "c4", "Later", "2026-06-15 08:30:01", None)]
    write(spark, folder, "personnel_assignment", [(a, i, n, ts(s), e and ts(e)) for a, i, n, s, e in held],
          "personnel_id string, care_position_profile_id string, care_position_name string, "
          "assignment_start_dttm timestamp_ntz, assignment_end_dttm timestamp_ntz")
    return folder


def test_latest_role_and_profile(spark, root):
    """Among the roles of the highest version, the latest extract wins, then the smallest role id."""
    got = {r.personnel_id: (r.person_id, r.role_id, r.role_name, r.ccmp_id) for r in staff.staff_latest_profile(spark, root).collect()}
    assert got == {
        "ann": (1, "r4", "CONNECT NP", "p-ann"), "ann2": (2, "r1", "CONNECT RN", "p-ann2"), "bea": (3, "r1", "CONNECT RN", "p-bea"),
        "cy": (4, "r2", None, None), "gus": (8, "r1", "CONNECT RN", "p-gus")}
    roles = {r.personnel_id: r.role_id for r in staff.staff_current_role(spark, root).collect()}
    assert roles == {account: role for account, (_, role, *_) in got.items()}


def test_idle_staff(spark, root):
    """A session at the cutoff is too old; namesakes share a row; no profile means no session."""
    rows = staff.staff_idle(spark, root, AS_OF).collect()
    assert sorted(map(tuple, rows)) == [("Ames, Ann", 0), ("Boyd, Bea", 0), ("Cole, Cy", 0), ("Gray, Gus", 0)]


def test_never_active_staff(spark, root):
    """Only accounts with profile and extension count, and only sessions of exactly that profile."""
    rows = staff.staff_never_active(spark, root, AS_OF).collect()
    assert [tuple(r) for r in rows] == [("Boyd, Bea", "BEA", "CONNECT RN", "p-bea", "5550000003", 0)]


def test_assignments_by_username(spark, root):
    """Repeated aliases and profile versions repeat the assignments; the latest start comes first."""
    rows = staff.staff_assignments(spark, root, "ANN", limit=5).collect()
    assert [(r.care_position_profile_id, r.rpt_version) for r in rows] == [("c4", 1), ("c4", 1), ("c4", 2), ("c4", 2), ("c1", 1)]
    assert staff.staff_assignments(spark, root, "CY").collect() == []


def test_username_audit(spark, root):
    got = {r.person_id: (r.reason, r.candidate) for r in staff.username_link_audit(spark, root).collect()}
    assert got == {5: ("case_or_space", "DI"), 6: ("null_username", None), 7: ("no_alias", None), 9: ("no_alias", None)}


def test_access_review(spark, root):
    rows = {r.personnel_id: r for r in staff.staff_access_review(spark, root, AS_OF, issuer="EHR_MAIN").collect()}
    assert rows.keys() == {"ann", "ann2", "bea", "cy", "gus"}
    ann, cy = rows["ann"], rows["cy"]
    assert (ann.n_sessions, ann.last_session_dttm, ann.idle, ann.positions, ann.n_open) == (1, CUTOFF, True, "Charge, Triage", 2)
    assert (cy.has_profile, cy.extension_fault, cy.n_sessions, cy.idle, cy.positions, cy.n_open) == (True, None, 0, True, "", 0)
    assert (rows["ann2"].extension_fault, rows["ann2"].idle, rows["gus"].delete_ind) == ("not_10_digits", False, True)
    assert {r.personnel_id for r in staff.staff_access_review(spark, root, AS_OF).collect()} == {"hy", "bea"}


def test_issuer_differences(spark, root):
    def found(*issuers):
        return sorted(map(str, staff.staff_issuer_differences(spark, root, AS_OF, issuers).collect()))

    rows = staff.staff_issuer_differences(spark, root, AS_OF).collect()
    assert {(r.report, r.issuer, r.name_full_formatted) for r in rows} == {
        ("staff_idle", "DIRECTORY", "Hale, Hy"), *(("staff_idle", "EHR_MAIN", n) for n in ("Ames, Ann", "Cole, Cy", "Gray, Gus")),
        ("staff_extensions", "EHR_MAIN", "Ames, Ann")}
    assert found("EHR_MAIN", "DIRECTORY") == found("DIRECTORY", "EHR_MAIN")
    assert found("DIRECTORY", "DIRECTORY") == []


def test_reports_from_daily_counts(spark, root):
    daily = maintain_session_counts(spark, f"{root}/connect_session.parquet")
    reports = (staff.staff_idle, staff.staff_never_active, staff.staff_idle_by_role, staff.staff_access_review)
    for report in (*reports, lambda s, r, _, daily=None: staff.staff_last_session(s, r, daily=daily)):
        want = sorted(map(str, report(spark, root, AS_OF).collect()))
        assert want and sorted(map(str, report(spark, root, AS_OF, daily=daily).collect())) == want
