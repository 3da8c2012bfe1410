from pyspark.sql import functions as F

from chartwise.sources import crosswalk as cw
from helpers import LINES_SCHEMA, crosswalk_lines


def _lines(spark, lines):
    return spark.createDataFrame(crosswalk_lines("x.csv", lines), LINES_SCHEMA)


def test_fields_quotes_and_null_tokens(spark):
    lines = _lines(spark, [
        'F,S,"Lids, Lashes OD",7,Area,Elem,C#1,String,"say ""hi"""',
        "F,S,D,7.00,NULL,null,\\N,,",
    ])
    good = {r["line_no"]: r for r in cw.load_crosswalk(lines, "x.csv").collect()}
    assert good[2]["cerner_event_display"] == "Lids, Lashes OD"
    assert good[2]["comment"] == 'say "hi"'
    assert good[2]["event_code"] == 7
    assert good[3]["event_code"] == 7
    assert good[3]["epic_exam_area"] is None and good[3]["epic_data_element"] is None
    assert good[3]["epic_cui"] is None and good[3]["epic_format"] is None and good[3]["comment"] is None


def test_reject_reasons_in_order(spark):
    long_section = "X" * 41
    lines = _lines(spark, [
        "F,S,D",                                  # too few fields
        "F,S,D,7,A,B,C,String,c,extra",           # too many fields
        f"F,{long_section},D,7,A,B,C,String,",    # 41 characters where 40 is the limit
        "F,S,D,7.5,A,B,C,String,",                # fractional code
        "F,S,D,x,A,B,C,String,",                  # non-numeric code
        "F,S,Escaped\\, comma,7,A,B,C,String,",   # backslash is no escape: ten fields
        "",                                        # blank line
        "F,S,D,NULL,A,B,C,String,",               # NULL code is allowed
    ])
    rejects = {r["line_no"]: r["reason"] for r in cw.crosswalk_rejects(lines, "x.csv").collect()}
    assert rejects == {2: "field_count", 3: "field_count", 4: "too_long", 5: "bad_code",
                       6: "bad_code", 7: "field_count", 8: "field_count"}


def test_good_and_rejected_cover_every_line_once(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/sf0.001/code_map_csv.parquet")
    for name in ("exam_map.csv", "optical_rx_map.csv", "forms_map.csv"):
        body = raw.filter((F.col("file_name") == name) & (F.col("line_no") > 1))
        good = cw.load_crosswalk(raw, name).select("line_no")
        bad = cw.crosswalk_rejects(raw, name).select("line_no")
        both = sorted(r[0] for r in good.unionByName(bad).collect())
        assert both == sorted(r[0] for r in body.select("line_no").collect())


def test_codes_match_event_codes_only_when_whole(spark):
    lines = _lines(spark, [f"F,S,D,{code},A,B,C,String," for code in ("7", "7.00", "7.5", "x")])
    good = cw.usable_mappings(cw.load_crosswalk(lines, "x.csv"))
    assert sorted(r["line_no"] for r in good.collect()) == [2, 3]


def test_lines_from_files_numbers_lines(spark, table_dir):
    path = f"{table_dir}/map.csv"
    with open(path, "w") as fh:
        fh.write("h1,h2\n" + "a,b\n" + "\n" + "c,d\n")
    rows = cw.lines_from_files(spark, path).orderBy("line_no").collect()
    assert [(r["file_name"], r["line_no"], r["line"]) for r in rows] == [
        ("map.csv", 1, "h1,h2"), ("map.csv", 2, "a,b"), ("map.csv", 3, ""), ("map.csv", 4, "c,d"),
    ]
