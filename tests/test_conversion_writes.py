"""Written conversion runs, long crosswalk fields and long chains of shared aliases."""

import random

from chartwise.operators.components import connected_components
from chartwise.plans.conversion import write_conversion
from chartwise.sources.crosswalk import parse_lines
from tests.helpers import LINES_SCHEMA, crosswalk_lines


def test_a_rerun_replaces_its_own_run_only(spark, table_dir):
    rows, none = spark.range(5), spark.range(0)
    first, second = "2026-06-01 00:00:00", "2026-06-02 00:00:00"
    assert write_conversion(spark, none, none, table_dir, first).count() == 0
    assert write_conversion(spark, rows, rows, table_dir, first).count() == 5
    write_conversion(spark, rows, rows, table_dir, second)
    assert write_conversion(spark, none, none, table_dir, first).columns == ["id"]
    assert spark.read.parquet(f"{table_dir}/converted").count() == 5
    assert spark.read.parquet(f"{table_dir}/rejects").count() == 5


def test_long_and_broken_quotes_reject_a_line(spark):
    lines = crosswalk_lines("m.csv", [f'"{"x" * 100_000}",s,e,1,a,b,c,d,', '"F"junk,s,e,1,a,b,c,d,', '"F, ""g""",s,e,1,a,b,c,d,'])
    got = {r.line_no: (r.reason, r.cerner_form) for r in parse_lines(spark.createDataFrame(lines, LINES_SCHEMA)).collect()}
    assert got[2][0] == "too_long"
    assert got[3] == (None, '"F"junk') and got[4] == (None, 'F, "g"')


def test_a_long_chain_is_one_component(spark):
    nodes = list(range(200))
    random.Random(1).shuffle(nodes)
    links = [(n, f"k{i + j}") for i, n in enumerate(nodes) for j in (0, 1)]
    found = connected_components(spark.createDataFrame(links, "node int, key string")).collect()
    assert {(r.component, r["size"]) for r in found} == {(0, 200)}
