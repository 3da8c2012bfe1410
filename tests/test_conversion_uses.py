"""Jobs around a conversion run: lineage, checked loads, latest values and the partitioned event table."""

from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartwise import config
from chartwise.plans import conversion
from helpers import AS_OF


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def run(spark, root):
    return conversion.conversion_run(spark, root, AS_OF)


def rows(frame):
    return sorted(map(str, frame.collect()))


def test_lineage_merges_to_the_run(spark, root, run):
    items = conversion.conversion_lineage(spark, root, AS_OF).withColumn("epic_data_val", F.col("recoded_val"))
    merged = [
        conversion.merge_converted(items.filter(F.col("source") == source)).select(F.lit(source).alias("source"), *conversion.OUTPUT_COLUMNS)
        for source, *_ in conversion.CONVERSIONS]
    assert rows(reduce(DataFrame.unionByName, merged)) == rows(run) != []


def test_held_back_and_passed_make_the_run(spark, root, run, table_dir):
    held = conversion.conversion_held_back(spark, root, AS_OF, out_dir=f"{table_dir}/checked")
    passed = spark.read.parquet(f"{table_dir}/checked/passed")
    assert rows(held.unionByName(passed)) == rows(run)
    assert held.count() and held.filter("epic_data_val in ('0', '1')").isEmpty()
    # Elements that ask for a flag are named so in the crosswalks.
    assert passed.filter("epic_data_element like '% Normal' and epic_data_val not in ('0', '1')").isEmpty()


def test_latest_value_of_each_patient(spark, root):
    want, counts = {}, {}
    made = {"exam": conversion.exam_conversion(spark, root, AS_OF, 365), "forms": conversion.forms_conversion(spark, root, AS_OF, 365)}
    for source, frame in made.items():
        for r in frame.filter("epic_data_val <> ''").collect():
            key = (source, r.mrn, r.epic_exam_area, r.epic_data_element, r.epic_cui)
            counts[key] = counts.get(key, 0) + 1
            old = want.get(key)
            if old is None or r.result_datetime > old[1] or (r.result_datetime == old[1] and r.csn < old[0]):
                want[key] = (r.csn, r.result_datetime, r.epic_data_val)
    got = conversion.latest_patient_values(spark, root, AS_OF).filter("source <> 'prescriptions'").collect()
    assert {tuple(r)[:5]: tuple(r)[5:] for r in got} == {key: (*value, counts[key]) for key, value in want.items()}


def test_look_back_skips_files_of_earlier_months(spark, root, table_dir, capsys):
    by_month = conversion.partition_events(spark, root, table_dir)
    as_of = conversion.temporal.resolve_as_of(spark, AS_OF)
    args = as_of, config.EXAM_DAYS
    flat = conversion.flatten_event_tree(spark, root, *args)
    assert rows(conversion.flatten_event_tree_frames(by_month, *args)) == rows(flat)
    first = F.trunc(F.to_date(conversion.ts_lit(conversion.temporal.days_before(*args))), "month")
    read = by_month.filter(F.col(conversion.EVENT_MONTH) >= first)
    read.explain("formatted")
    assert "PartitionFilters: [isnotnull(event_month" in capsys.readouterr().out
    assert 0 < len(read.inputFiles()) <= len(by_month.inputFiles())
