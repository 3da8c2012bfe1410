"""Conversion edge cases on hand-built tables (all rows made up for the tests)."""

import datetime as dt
import re

from chartwise.plans import conversion
from helpers import (
    AS_OF, ENCNTR_ALIAS_SCHEMA, EVENT_SCHEMA, LINES_SCHEMA, OPEN, PERSON_ALIAS_SCHEMA, PERSON_SCHEMA,
    crosswalk_lines, write,
)

FORM, SECTION = "Ophthalmology Main Exam", "External Exam"
T0 = dt.datetime(2026, 6, 10, 9, 0)


def _event(ce_id, event_id, parent, person, encntr, code, title, value, status=25, end=T0,
           valid=OPEN, verified=None):
    return (ce_id, event_id, parent, person, encntr, code, title, value, status, end,
            verified or end, valid, verified or end)


def _tables(spark, folder, events, people, person_aliases, visit_aliases, map_lines):
    write(spark, folder, "clinical_event", events, EVENT_SCHEMA)
    write(spark, folder, "person", people, PERSON_SCHEMA)
    write(spark, folder, "person_alias", person_aliases, PERSON_ALIAS_SCHEMA)
    write(spark, folder, "encntr_alias", visit_aliases, ENCNTR_ALIAS_SCHEMA)
    write(spark, folder, "code_map_csv", crosswalk_lines("exam_map.csv", map_lines), LINES_SCHEMA)


def _tree(person, encntr, base, results, **kw):
    rows = [
        _event(base, base, base, person, encntr, 1, FORM, None, **kw),
        _event(base + 1, base + 1, base, person, encntr, 2, SECTION, None),
    ]
    for i, (code, title, value) in enumerate(results):
        rows.append(_event(base + 2 + i, base + 2 + i, base + 1, person, encntr, code, title, value))
    return rows


MAP = [
    f"{FORM},{SECTION},Cornea OD,11,Main Exam/External,Right Eye Cornea Normal,C#1,0 or 1,",
    f"{FORM},{SECTION},Cornea OD,11,Main Exam/External,Right Eye Cornea,C#2,String,",
    f"{FORM},{SECTION},Note,12,Main Exam/External,Note,C#3,String,",
]


def test_patient_filters_and_multiplicity(spark, table_dir):
    normal = "Unremarkable tear film, epithelium, stroma"
    events = (
        _tree(1, 101, 1000, [(11, "Cornea OD", normal)])          # two live record numbers
        + _tree(2, 102, 2000, [(11, "Cornea OD", "hazy")])        # no record number
        + _tree(3, 103, 3000, [(11, "Cornea OD", normal)])        # test patient
        + _tree(4, 104, 4000, [(11, "Cornea OD", normal)])        # NULL surname
    )
    people = [(1, "SMITH", "A", None, 1), (2, "JONES", "B", None, 1), (3, "SYSTEMTEST1", "C", None, 1),
              (4, None, "D", None, 1)]
    aliases = [(1, 1, "M1", 10, 3110551, 1, OPEN), (2, 1, "M2", 10, 3110551, 1, OPEN),
               (3, 3, "M3", 10, 3110551, 1, OPEN), (4, 4, "M4", 10, 3110551, 1, OPEN),
               (5, 2, "X2", 10, 999, 1, OPEN)]
    visits = [(i, 100 + i, f"V{i}", 1077, 1, OPEN) for i in range(1, 5)]
    _tables(spark, table_dir, events, people, aliases, visits, MAP)
    out = conversion.exam_conversion(spark, table_dir, AS_OF).collect()
    got = sorted((r["mrn"], r["epic_data_element"], r["epic_data_val"]) for r in out)
    assert got == [
        ("M1", "Right Eye Cornea", normal), ("M1", "Right Eye Cornea Normal", "1"),
        ("M2", "Right Eye Cornea", normal), ("M2", "Right Eye Cornea Normal", "1"),
    ]


def test_merge_order_and_empty_merge(spark, table_dir):
    # Four results in one group, merged by title (NULL last) then value: y; z; x.
    events = _tree(1, 101, 1000, [(12, "b", "x"), (12, "a", "z"), (12, "a", "y"), (12, None, None)])
    # A second exam whose only value is NULL merges to ''.
    later = dt.datetime(2026, 6, 11)
    events += [
        _event(5000, 5000, 5000, 1, 101, 1, FORM, None, end=later),
        _event(5001, 5001, 5000, 1, 101, 2, SECTION, None, end=later),
        _event(5002, 5002, 5001, 1, 101, 12, "a", None, end=later),
    ]
    people = [(1, "SMITH", "A", None, 1)]
    aliases = [(1, 1, "M1", 10, 3110551, 1, OPEN)]
    visits = [(1, 101, "V1", 1077, 1, OPEN)]
    map_lines = [f"{FORM},{SECTION},Note,12,Main Exam/External,Note,C#3,String,"]
    _tables(spark, table_dir, events, people, aliases, visits, map_lines)
    out = {r["result_datetime"]: r["epic_data_val"] for r in conversion.exam_conversion(spark, table_dir, AS_OF).collect()}
    assert out[T0] == "y; z; x"
    assert out[dt.datetime(2026, 6, 11)] == ""


def test_tree_validity_and_look_back(spark, table_dir):
    old = dt.datetime(2026, 1, 1)
    events = (
        _tree(1, 101, 1000, [(12, "Note", "kept")])
        + _tree(1, 101, 2000, [(12, "Note", "old form")], end=old)
        + _tree(1, 101, 3000, [(12, "Note", "expired form")], valid=dt.datetime(2026, 6, 14))
        + _tree(1, 101, 4000, [(12, "Note", "unaccepted form")], status=26)
        + _tree(1, 101, 5000, [(12, "Note", "expired today still counts")], valid=dt.datetime(2026, 6, 15, 1))
    )
    # A recent form with an old result keeps the result; the result's own time is not bounded.
    events.append(_event(6000, 6000, 1001, 1, 101, 12, "Note", "old result", end=old))
    # A form that is its own parent is not its own section.
    people = [(1, "SMITH", "A", None, 1)]
    _tables(spark, table_dir, events, people, [(1, 1, "M1", 10, 3110551, 1, OPEN)],
            [(1, 101, "V1", 1077, 1, OPEN)], [f"{FORM},{SECTION},Note,12,A,Note,C#3,String,"])
    flat = conversion.flatten_event_tree(spark, table_dir, AS_OF, 30).collect()
    values = sorted(r["result_val"] for r in flat)
    assert values == ["expired today still counts", "kept", "old result"]
    assert all(r["section_name"] == SECTION for r in flat)


def test_results_are_filtered_before_their_shuffle(spark, data_dir, capsys):
    """Where sections are too many to broadcast, a Bloom filter of them thins out the results of all years."""
    want = sorted(map(str, conversion.flatten_event_tree(spark, f"{data_dir}/sf0.01").collect()))
    # Between the sizes of the sections in the window and of all events.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "500k"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        flat = conversion.flatten_event_tree(spark, f"{data_dir}/sf0.01")
        flat.explain()
        assert re.search(r"might_contain\(.*xxhash64\(b?_?parent_event_id", capsys.readouterr().out)
        assert sorted(map(str, flat.collect())) == want
    finally:
        for key in settings:
            spark.conf.unset(key)
