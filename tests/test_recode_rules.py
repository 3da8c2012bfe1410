from pyspark.sql import functions as F

from chartwise.functions import packed
from chartwise.functions import recode as rc

ROW_SCHEMA = "form_name string, result_title string, epic_data_element string, result_val string"


def _apply(spark, rules, rows):
    df = spark.createDataFrame(rows, ROW_SCHEMA)
    return [r["v"] for r in df.select(rc.recode(rules).alias("v")).collect()]


def _exam_cases():
    cases = [
        ("Normal External Exam", "Normal External Exam", "External exam unremarkable", "1"),
        ("Normal External Exam", "Normal External Exam", "abnormal", "0"),
        ("Normal External Exam", "Normal External Exam", None, "0"),
        ("Iris Color OD", "Iris Color OD", "Brown", "Iris Color Right:Brown"),
        ("Iris Color OS", "Iris Color OS", "Blue", "Iris Color Left:Blue"),
        ("Iris Color OS", "Iris Color OS", None, None),
        ("Exam Comment", "Exam Comment", "free text", "free text"),
    ]
    for title, element, normal in rc.exam_normal_rules():
        cases.append((title, element, normal, "1"))
        cases.append((title, element, normal.upper(), "0"))
        cases.append((title, element, None, "0"))
        other = element.replace(" Normal", "")
        cases.append((title, other, normal, normal))
    return cases


def test_exam_rule_branches(spark):
    cases = _exam_cases()
    got = _apply(spark, rc.exam_rules(), [("Form", t, e, v) for t, e, v, _ in cases])
    assert list(zip(cases, got)) == [(c, c[3]) for c in cases]


def test_exam_rules_count():
    assert len(rc.exam_rules()) == 27
    assert ("Anterior Vitreous OD", "Right Eye Virteous Normal", "Clear") in rc.exam_normal_rules()
    assert ("Anterior Vitreous OS", "Left Eye Vitreous Normal", "Clear") in rc.exam_normal_rules()


VC = "Vision Correction"
RX_CASES = [
    ("F", "Nystagmus", "Nystagmus", "Absent", "0"),
    ("F", "Nystagmus", "Nystagmus", "Present", "1"),
    ("F", "Nystagmus", "Nystagmus", None, "1"),
    ("Optical Rx (Soft Contacts)", "X", "Type", "v", "Contacts"),
    ("Optical Rx (Specialty Contacts)", "X", "Right Eye Type", None, "Contacts"),
    ("Optical Rx (Glasses)", "X", "Left Eye Type", "v", "Glasses"),
    ("F", f"{VC} Expiration Date GP", "E", "0:2024022913450900", "2024-02-29"),
    ("F", f"{VC} Expiration Date SCL", "E", "0:2024", "2024--"),
    ("F", f"{VC} Expiration Date SCL", "E", None, None),
    ("F", "Tonometry Time of Day", "E", "0:2024022913450900", "13:45:09"),
    ("F", "Tonometry Time of Day", "E", "0:2024", "::"),
    ("F", f"{VC} Substitutions SCL", "E", "ok", "Substitution: ok"),
    ("F", f"{VC} Substitutions GP", "E", "ok", "Substitution: ok"),
    ("F", f"{VC} Disposal Schedule GP", "E", "daily", "Disposal: daily"),
    ("F", f"{VC} Contact Refill SCL", "E", "4", "Refill: 4"),
    ("F", f"{VC} Ordering Provider GL", "E", "Dr", "Ordered by: Dr"),
    ("F", f"{VC} Reason For GP", "E", "myopia", "Correction for: myopia"),
    ("F", f"{VC} OS Contact Color GP", "E", "blue", "Contact color: blue"),
    ("F", f"{VC} Type GL", "E", "bifocal", "Glass Type: bifocal"),
    ("F", f"{VC} Prism Type GL", "E", "base", "Prism Type: base"),
    ("F", f"{VC} Expiration Date GL", "E", "0:2024022913450900", "Expiration: 2024-02-29"),
    ("F", "Vision Correct Recommend Lens Enhance GL", "E", "AR", "Rec enhancement: AR"),
    ("F", "Correct Recommend Lens Enhance Sub GL", "E", "AR", "Rec enhancement subs: AR"),
    ("F", f"{VC} Ordering Provider GL", "E", None, None),
    ("F", "Sphere OD", "Sphere OD", "-1.25", "-1.25"),
]


def test_prescription_rule_branches(spark):
    got = _apply(spark, rc.prescription_rules(), [c[:4] for c in RX_CASES])
    assert list(zip(RX_CASES, got)) == [(c, c[4]) for c in RX_CASES]


def test_packed_timestamp_validates(spark):
    df = spark.createDataFrame(
        [("0:2024022913450900",), ("0:2023022913450900",), ("0:2024",), (None,), ("0:20240229134509",)],
        "v string",
    )
    out = df.select(packed.display_timestamp(packed.packed_timestamp(F.col("v"))).alias("t")).collect()
    assert [r["t"] for r in out] == ["02/29/2024 13:45:09", None, None, None, "02/29/2024 13:45:09"]


def test_recode_sql_matches_spark_rules():
    text = rc.recode_sql(rc.prescription_rules())
    assert text.count("WHEN ") >= 15
    assert "'Rec enhancement subs: '" in text
