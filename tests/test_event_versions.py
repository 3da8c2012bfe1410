"""Current event versions: corrections, late rows, a stop between deliveries, and sorts that stay small."""

import datetime as dt

from chartwise.streaming.event_versions import VERSION_COLUMNS, best_versions, maintain_event_versions
from helpers import EVENT_SCHEMA, OPEN

WHEN = dt.datetime(2026, 6, 10, 9, 0)


def version(row, event_id, value, valid=OPEN, arrived=WHEN):
    return (row, event_id, event_id, 1, 1, 1, "Exam", value, 25, WHEN, WHEN, valid, arrived)


def test_no_sort_before_events_meet(spark, table_dir):
    """An input split may be large; only the rows of one shuffle partition are sorted."""
    spark.createDataFrame([version(1, 1, "a")], EVENT_SCHEMA).write.parquet(f"{table_dir}/rows")
    rows = spark.read.parquet(f"{table_dir}/rows").select(*VERSION_COLUMNS)
    plan = best_versions(rows)._jdf.queryExecution().executedPlan().toString()
    above, _, below = plan.rpartition("Exchange")
    assert "Sort" in above and "Sort" not in below


def test_table_follows_the_feed(spark, table_dir):
    """All rows are made up."""
    feed, work = f"{table_dir}/feed", f"{table_dir}/work"

    def deliver(*rows):
        spark.createDataFrame(rows, EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(feed)

    def values():
        table = maintain_event_versions(spark, feed, work, n_buckets=4, max_files_per_trigger=2)
        return sorted((r.event_id, r.result_val) for r in table.collect())

    expired, later = dt.datetime(2026, 6, 11), WHEN + dt.timedelta(hours=1)
    deliver(version(1, 1, "first"), version(2, 2, "same"), version(2, 2, "same"))
    deliver(version(3, 1, "second", arrived=later), version(4, 3, "old", valid=expired))
    deliver(version(5, 4, "endless", valid=None))
    assert values() == [(1, "second"), (2, "same"), (3, "old"), (4, "endless")]
    deliver(version(6, 3, "new"), version(7, 1, "late", arrived=WHEN), version(8, 4, "ended", valid=expired))
    assert values() == [(1, "second"), (2, "same"), (3, "new"), (4, "ended")]
    assert values() == [(1, "second"), (2, "same"), (3, "new"), (4, "ended")]  # nothing new has arrived
