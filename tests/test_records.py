"""CSV records across line breaks, quotes and file blocks."""

import csv
import random

import pytest

from chartwise.sources import crosswalk as cw
from chartwise.sources.files import read_csv_strings, write_csv
from chartwise.sources.records import read_lines, read_records

# Made-up values with everything that quoting is for.
VALUES = ["plain", "", 'say "hi"', "two\nlines", "a,b", "\n", '"', ' " ,\n" ', "é ", "x\ny\nz"]


@pytest.fixture()
def small_blocks(spark):
    """Split even tiny files into many blocks."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def test_records_keep_quoted_breaks_across_blocks(spark, table_dir, small_blocks):
    draw = random.Random(2)
    rows = {name: [[draw.choice(VALUES) for _ in range(3)] for _ in range(150)] for name in ("a.csv", "b.csv")}
    for name, ending in (("a.csv", "\n"), ("b.csv", "\r\n")):
        with open(f"{table_dir}/{name}", "w", newline="") as file:
            csv.writer(file, lineterminator=ending).writerows([["h1", "h2", "h3"], *rows[name]])
    assert read_lines(spark, table_dir).select("block").distinct().count() > 20
    got = read_csv_strings(spark, table_dir).collect()
    assert got[0].asDict().keys() == {"h1", "h2", "h3"}
    assert sorted(map(tuple, got)) == sorted(map(tuple, rows["a.csv"] + rows["b.csv"]))


def test_line_numbers_count_lines_not_records(spark, table_dir, small_blocks):
    text = "h\n" + 'a,"1\n2\n3"\n' * 40 + "b\n"
    with open(f"{table_dir}/x.csv", "w") as file:
        file.write(text)
    got = sorted((r.line_no, r.line) for r in read_records(spark, f"{table_dir}/x.csv").collect())
    assert got == [(1, "h"), *((2 + 3 * i, 'a,"1\n2\n3"') for i in range(40)), (122, "b")]
    single = sorted((r.line_no, r.line) for r in read_records(spark, f"{table_dir}/x.csv", quoted_breaks=False).collect())
    assert single == list(enumerate(text.splitlines(), 1))


def test_quoted_break_stays_in_its_mapping(spark, table_dir):
    """Neither half of a broken field may turn into a mapping of its own."""
    with open(f"{table_dir}/map.csv", "w") as file:
        file.write('header\n"F\nG",S,D,7,A,E,C,String,\nplain,S,D,8,A,E,C,String,\n')
    good = cw.load_crosswalk(cw.lines_from_files(spark, f"{table_dir}/map.csv"), "map.csv").collect()
    assert sorted((r.line_no, r.cerner_form, r.event_code) for r in good) == [(2, "F\nG", 7), (4, "plain", 8)]


def test_csv_round_trip(spark, table_dir):
    rows = [(a, b) for a in VALUES for b in VALUES if a or b]
    write_csv(spark.createDataFrame(rows, "first string, second string").repartition(3), f"{table_dir}/out")
    assert sorted(map(tuple, read_csv_strings(spark, f"{table_dir}/out").collect())) == sorted(rows)
