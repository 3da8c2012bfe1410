import pytest
from pyspark.sql import functions as F

from chartwise.operators.reshape import cell_grid, discover_names, first_seen_order, pivot_wide
from chartwise.plans.conversion import pivot_column
from chartwise.plans.event_quality import distinct_pairs

# The eight-row school sample: (district, school, class, category, count, sequence).
SCHOOL_ROWS = [
    ("A", "abc", 8, "Male", 50, 1), ("A", "abc", 8, "Female", 43, 2),
    ("A", "abc", 9, "Male", 38, 3), ("A", "abc", 9, "Female", 36, 4),
    ("A", "def", 10, "Male", 56, 5), ("A", "def", 10, "Female", 48, 6),
    ("A", "def", 10, "Nonbinary", 64, 7), ("A", "dif", 10, "Female", 22, 8),
]
SCHOOL_SCHEMA = "district string, schoolName string, class int, category string, count int, seq int"


def test_pivot_sample(spark):
    df = spark.createDataFrame(SCHOOL_ROWS, SCHOOL_SCHEMA)
    keys = ["district", "schoolName", "class"]
    order = first_seen_order(df, "category", "seq").orderBy("position").collect()
    names = [r["category"] for r in order]
    assert names == ["Male", "Female", "Nonbinary"]
    wide = pivot_wide(df, keys, "category", "count", names).orderBy(*keys).collect()
    assert [tuple(r) for r in wide] == [
        ("A", "abc", 8, "50", "43", ""), ("A", "abc", 9, "38", "36", ""),
        ("A", "def", 10, "56", "48", "64"), ("A", "dif", 10, "", "22", ""),
    ]


def test_pivot_round_trip_gives_back_cells(spark):
    df = spark.createDataFrame(SCHOOL_ROWS, SCHOOL_SCHEMA).withColumn("count", F.col("count").cast("string"))
    keys = ["district", "schoolName", "class"]
    cells = cell_grid(df, keys, "category", "count")
    back = sorted(tuple(r) for r in cells.filter(F.col("cell") != "").collect())
    assert back == sorted((d, s, c, cat, n) for d, s, c, cat, n in df.drop("seq").collect())
    assert cells.count() == 4 * 3


def test_same_cell_twice_keeps_greatest(spark):
    df = spark.createDataFrame([("k", "a", "1"), ("k", "a", "9"), ("k", "b", None)], "key string, n string, v string")
    wide = pivot_wide(df, ["key"], "n", "v", ["a", "b"]).collect()
    assert [tuple(r) for r in wide] == [("k", "9", "")]


def test_names_differing_in_case_fail(spark):
    df = spark.createDataFrame([("k", "a", "1"), ("k", "A", "2")], "key string, n string, v string")
    with pytest.raises(ValueError):
        discover_names(df, "n", ["key"])
    clash = spark.createDataFrame([("k", "KEY", "1")], "key string, n string, v string")
    with pytest.raises(ValueError):
        discover_names(clash, "n", ["key"])


def test_empty_pivot_is_empty(spark):
    df = spark.createDataFrame([], "key string, n string, v string")
    names = discover_names(df, "n", ["key"])
    assert names == []
    assert pivot_wide(df, ["key"], "n", "v", names).count() == 0
    assert cell_grid(df, ["key"], "n", "v").count() == 0


def test_cell_grid_takes_any_number_of_names(spark):
    df = spark.range(10_500).selectExpr("id % 2 AS key", "concat('n', id) AS n", "'x' AS v")
    cells = cell_grid(df, ["key"], "n", "v")
    assert (cells.count(), cells.filter("cell = 'x'").count()) == (21_000, 10_500)


def test_distinct_pairs_sample(spark):
    df = spark.createDataFrame([("John", 25), ("Alice", 30), ("John", 25), ("Bob", 22)], "name string, age int")
    pairs = sorted(tuple(r) for r in distinct_pairs(df, ["name", "age"]).collect())
    assert pairs == [("age", "22"), ("age", "25"), ("age", "30"), ("name", "Alice"), ("name", "Bob"),
                     ("name", "John")]


def test_pivot_column_names(spark):
    df = spark.createDataFrame([("Main Exam/X", "Right Eye", "C#1"), ("A", None, "C#2")], "a string, e string, c string")
    out = [r[0] for r in df.select(pivot_column(F.col("a"), F.col("e"), F.col("c"))).collect()]
    assert out == ["Main_Exam_X_Right_Eye_C_1", None]


def test_suggestions_recover_held_out_targets(spark, data_dir):
    """Hold out a third of the mapped result kinds and check the model ranks their true target."""
    from chartwise.plans import conversion, suggestions
    from chartwise.sources.tables import Tables

    root = f"{data_dir}/sf0.01"
    t = Tables(spark, root)
    mapping = conversion.usable_crosswalk(t.code_map_csv, "exam_map.csv")
    flat = conversion.flatten_event_tree_frames(t.clinical_event, "2026-06-15 08:30:00", 365)
    mapped = conversion.map_results(flat, mapping)
    held = F.pmod(F.xxhash64("result_title"), F.lit(3)) == 0
    train, test = mapped.filter(~held), mapped.filter(held)
    kinds = ["result_title", "epic_exam_area", "epic_data_element", "epic_cui"]
    truth = {(r[0], r[1], r[2], r[3]) for r in test.select(*kinds).distinct().collect()}
    out = suggestions.suggest_targets(train, test.select(*kinds[:1], "result_val", *kinds[1:]),
                                      ["result_title"], top=3).collect()
    suggested = {(r["result_title"], r["epic_exam_area"], r["epic_data_element"], r["epic_cui"]) for r in out}
    titles = {k[0] for k in truth}
    known_targets = {tuple(r) for r in train.select(*kinds[1:]).distinct().collect()}
    reachable = {k for k in truth if k[1:] in known_targets}
    hits = {k[0] for k in reachable if k in suggested}
    assert titles and len(hits) >= 0.5 * len({k[0] for k in reachable})
