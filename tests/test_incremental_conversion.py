"""The exam conversion kept current: stops, repeats, late sections, empty batches and another run time."""

import datetime as dt

import pytest

from chartwise.plans.conversion import exam_conversion
from chartwise.streaming.incremental_conversion import EventStore, maintain_exam_conversion
from helpers import (
    AS_OF, ENCNTR_ALIAS_SCHEMA, EVENT_SCHEMA, LINES_SCHEMA, OPEN, PERSON_ALIAS_SCHEMA, PERSON_SCHEMA, crosswalk_lines, write,
)

WHEN = dt.datetime(2026, 6, 10, 9, 0)


def event(row, event_id, parent, visit, code, title, value=None, valid=OPEN):
    return (row, event_id, parent, visit, visit, code, title, value, 25, WHEN, WHEN, valid, WHEN)


@pytest.fixture()
def hospital(spark, table_dir):
    """A feed folder and the tables beside it; all rows are made up."""
    write(spark, table_dir, "person", [(i, "SMITH", "A", None, 1) for i in (1, 2, 3)], PERSON_SCHEMA)
    write(spark, table_dir, "person_alias", [(i, i, f"M{i}", 10, 3110551, 1, OPEN) for i in (1, 2, 3)], PERSON_ALIAS_SCHEMA)
    write(spark, table_dir, "encntr_alias", [(i, i, f"V{i}", 1077, 1, OPEN) for i in (1, 2)], ENCNTR_ALIAS_SCHEMA)
    write(spark, table_dir, "code_map_csv", crosswalk_lines("exam_map.csv", ["Exam,Lids,Note,12,Area,Note,C#3,String,"]), LINES_SCHEMA)
    return table_dir


def test_target_follows_the_feed(spark, hospital):
    feed, work = f"{hospital}/clinical_event.parquet", f"{hospital}/work"

    def deliver(*events):
        spark.createDataFrame(events, EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(feed)

    def check(values, as_of=AS_OF):
        got = maintain_exam_conversion(spark, feed, hospital, as_of, work_dir=work, n_buckets=4)
        assert sorted(map(str, got.collect())) == sorted(map(str, exam_conversion(spark, hospital, as_of).collect()))
        assert {r.csn: r.epic_data_val for r in got.collect()} == values

    deliver()
    check({})
    deliver(event(1, 90, 90, 3, 1, "Exam"))  # a visit without a number
    check({})
    result = event(4, 12, 11, 1, 12, "Note", "red")
    deliver(event(2, 10, 10, 1, 1, "Exam"), result)  # the section between them is late
    check({})
    deliver(event(3, 11, 10, 1, 2, "Lids"))
    check({"V1": "red"})
    deliver(result)
    check({"V1": "red; red"})
    deliver(event(5, 20, 20, 2, 1, "Exam"), event(6, 21, 20, 2, 2, "Lids"),
            event(7, 22, 21, 2, 12, "Note", "old", valid=dt.datetime(2026, 6, 20)))
    check({"V1": "red; red", "V2": "old"})
    check({"V1": "red; red", "V2": "old"})  # nothing new has arrived
    check({"V1": "red; red"}, "2026-06-25 08:00:00")  # one result has expired by then
    check({"V1": "red; red", "V2": "old"})
    check({}, "2026-09-01 08:00:00")


def test_store_opens_only_what_a_batch_touches(spark, table_dir):
    """Made-up rows: 40 visits with a form, a section and a result each; one result belongs to another visit."""
    rows = [event(3 * v + k, 100 * v + k, 100 * v + max(k - 1, 0), v, 1, "Exam") for v in range(1, 41) for k in range(3)]
    rows.append(event(900, 903, 401, 7, 1, "Exam"))
    frame = spark.createDataFrame(rows, EVENT_SCHEMA)
    store = EventStore(spark, table_dir, 32, frame.schema)
    store.add(frame, 0)
    store.add(frame.filter("encntr_id = 4"), 1)
    store.add(frame.filter("encntr_id = 4"), 1)  # the second batch arrives twice
    assert store.everything().count() == 121 + 3
    late = frame.filter("event_id = 903")
    assert {r.id for r in store.forms_changed(late).collect()} == {903, 401, 400}
    found = store.of_visits(spark.createDataFrame([(4,)], "encntr_id long"))
    assert {400, 401, 402, 903} <= {r.event_id for r in found.collect()}
    assert found.count() < 40


def test_index_is_not_sorted(spark, table_dir):
    """Made-up rows: forms with a section each."""
    rows = [event(2 * v + k, 10 * v + k, 10 * v, v, 1, "Exam") for v in range(1, 9) for k in range(2)]
    frame = spark.createDataFrame(rows, EVENT_SCHEMA)
    store = EventStore(spark, table_dir, 4, frame.schema)
    store.add(frame, 0)
    ids = spark.createDataFrame([(10,), (20,)], "id long")
    below = store.links(ids, by_parent=True)
    assert sorted(r.event_id for r in below.collect()) == [10, 11, 20, 21]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if there were many ids
    try:
        assert "Sort" not in store.links(ids, by_parent=True)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
