"""The crosswalk worksheet against its parts, and suggestions of targets that lack a part."""

from collections import Counter, defaultdict

from chartwise.plans import conversion, crosswalks, forms, suggestions
from chartwise.sources.files import read_csv_strings
from helpers import AS_OF


def test_worksheet_lists_every_field(spark, data_dir, table_dir):
    root = f"{data_dir}/sf0.01"
    displays = defaultdict(set)
    for r in forms.form_catalog(spark, root, AS_OF, prefix="").collect():
        if r.event_cd is not None:
            displays[r.form_name, r.section, r.event_cd].add(r.event_code_display)
    used = Counter((r.form_name, r.section_name, r.event_cd) for r in conversion.flatten_event_tree(spark, root, AS_OF, 365).collect())
    targets = defaultdict(set)
    for r in crosswalks.crosswalk_targets(spark, root).collect():
        targets[r.cerner_form, r.cerner_section, r.event_code].add((r.epic_exam_area, r.epic_data_element, r.epic_cui, r.epic_format))
    want = [
        (form, section, min((x for x in shown if x is not None), default=None), code, *target, used[form, section, code])
        for (form, section, code), shown in displays.items()
        for target in targets.get((form, section, code), [(None,) * 4])]
    sheet = crosswalks.crosswalk_worksheet(spark, root, AS_OF, out_dir=f"{table_dir}/sheet")
    assert sorted(map(tuple, sheet.collect()), key=str) == sorted(want, key=str) != []
    assert read_csv_strings(spark, f"{table_dir}/sheet").count() == len(want)


def test_targets_without_a_concept_are_suggested(spark):
    target = "epic_exam_area string, epic_data_element string, epic_cui string"
    known = spark.createDataFrame(
        [("Lens OD", "clear", "Exam", "Lens", None), ("Pupil", "round", "Exam", "Pupil", "C#1")], f"result_title string, result_val string, {target}")
    asked = spark.createDataFrame([("Lens OS", "clear")], "result_title string, result_val string")
    best = suggestions.suggest_targets(known, asked, ["result_title"], top=1).first()
    assert (best.epic_data_element, best.epic_cui) == ("Lens", None)
