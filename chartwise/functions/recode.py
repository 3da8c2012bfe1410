"""Ordered recoding rules as data, folded into one ``CASE`` expression.

A rule set is a list of ``Rule`` objects tried in order; the first whose
condition holds gives the output, otherwise the raw value passes through.
Conditions and outputs are built from a small vocabulary (equality and
membership tests on named columns, flags, labels, packed-date slices), so the
same rules can be rendered both as a Spark column and as SQL text.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartwise.functions.packed import packed_date, packed_time


@dataclass(frozen=True)
class Rule:
    """One branch: when ``column`` is in ``values`` (and ``also`` holds), emit ``output``.

    ``output`` is one of
    ``("flag", text, if_equal, otherwise)`` - compare the value with a text;
    ``("label", prefix)`` - prefix + value;
    ``("label_date", prefix)`` - prefix + packed date of the value;
    ``("date",)`` / ``("time",)`` - packed date or time of the value;
    ``("choose", column, values, then, otherwise)`` - constant chosen by another column.
    """

    column: str
    values: tuple[str, ...]
    output: tuple
    also: tuple[str, tuple[str, ...]] | None = None


# Normal-finding texts of the eye exam: (structure, target word, normal text).
# The title is "<structure> OD" (right eye) or "<structure> OS" (left eye) and
# the target element "Right Eye <word> Normal" or "Left Eye <word> Normal".
EXAM_NORMAL_TEXTS = (
    ("Anterior Chamber", "AC", "Unremarkable depth, no cells or flare"),
    ("Anterior Vitreous", "Vitreous", "Clear"),
    ("Conjunctiva/Sclera", "Conjunctiva", "White and quiet"),
    ("Cornea", "Cornea", "Unremarkable tear film, epithelium, stroma"),
    ("Disc", "Disc", "Pink, flat, sharp margins"),
    ("Iris", "Iris", "Unremarkable"),
    ("Lens", "Lens", "Clear, with normal capsule, cortex, and nucleus"),
    ("Lids, Lashes", "Lids", "Unremarkable"),
    ("Macula", "Macula", "Unremarkable"),
    ("Periphery", "Periphery", "Unremarkable"),
    ("Vessels", "Vessels", "Unremarkable course and caliber"),
    ("Vitreous", "Vitreous", "Clear"),
)

# The right-eye target of the anterior vitreous is spelled "Virteous" in the
# receiving system's element list; kept as data so a site can override it.
RIGHT_EYE_WORD_OVERRIDES = {"Anterior Vitreous": "Virteous"}

# The external exam: title, normal text.
EXTERNAL_EXAM_TITLE = "Normal External Exam"
EXTERNAL_EXAM_NORMAL = "External exam unremarkable"

# Iris colour labels: title, prefix (no space after the colon).
IRIS_COLOR_LABELS = (
    ("Iris Color OD", "Iris Color Right:"),
    ("Iris Color OS", "Iris Color Left:"),
)


def exam_normal_rules(
    normal_texts=EXAM_NORMAL_TEXTS, right_overrides=RIGHT_EYE_WORD_OVERRIDES
) -> list[tuple[str, str, str]]:
    """(title, target element, normal text) for every structure and eye."""
    out = []
    for structure, word, normal in normal_texts:
        right_word = right_overrides.get(structure, word)
        out.append((f"{structure} OD", f"Right Eye {right_word} Normal", normal))
        out.append((f"{structure} OS", f"Left Eye {word} Normal", normal))
    return out


def exam_rules() -> list[Rule]:
    """The exam rule set: external exam flag, 24 normal flags, 2 iris labels."""
    rules = [
        Rule("result_title", (EXTERNAL_EXAM_TITLE,), ("flag", EXTERNAL_EXAM_NORMAL, "1", "0")),
    ]
    for title, element, normal in exam_normal_rules():
        rules.append(
            Rule("result_title", (title,), ("flag", normal, "1", "0"),
                 also=("epic_data_element", (element,)))
        )
    for title, prefix in IRIS_COLOR_LABELS:
        rules.append(Rule("result_title", (title,), ("label", prefix)))
    return rules


VC = "Vision Correction"

# Prescription forms whose lens type is contacts; every other form is glasses.
CONTACT_FORMS = ("Optical Rx (Soft Contacts)", "Optical Rx (Specialty Contacts)")
TYPE_ELEMENTS = ("Right Eye Type", "Left Eye Type", "Type")

# Labelled prescription texts: (title suffixes after "Vision Correction ", prefix).
PRESCRIPTION_LABELS = (
    (("Substitutions SCL", "Substitutions GP"), "Substitution: "),
    (("Disposal Schedule SCL", "Disposal Schedule GP"), "Disposal: "),
    (("Contact Refill SCL", "Contact Refill GP"), "Refill: "),
    (("Ordering Provider SCL", "Ordering Provider GP", "Ordering Provider GL"), "Ordered by: "),
    (("Reason For SCL", "Reason For GP", "Reason For GL"), "Correction for: "),
    (("OD Contact Color GP", "OS Contact Color GP"), "Contact color: "),
    (("Type GL",), "Glass Type: "),
    (("Prism Type GL",), "Prism Type: "),
)


def prescription_rules() -> list[Rule]:
    """The prescription rule set, in order."""
    rules = [
        Rule("result_title", ("Nystagmus",), ("flag", "Absent", "0", "1")),
        Rule("epic_data_element", TYPE_ELEMENTS,
             ("choose", "form_name", CONTACT_FORMS, "Contacts", "Glasses")),
        Rule("result_title", (f"{VC} Expiration Date GP", f"{VC} Expiration Date SCL"), ("date",)),
        Rule("result_title", ("Tonometry Time of Day",), ("time",)),
    ]
    for suffixes, prefix in PRESCRIPTION_LABELS:
        rules.append(Rule("result_title", tuple(f"{VC} {s}" for s in suffixes), ("label", prefix)))
    rules.append(Rule("result_title", (f"{VC} Expiration Date GL",), ("label_date", "Expiration: ")))
    rules.append(Rule("result_title", ("Vision Correct Recommend Lens Enhance GL",),
                      ("label", "Rec enhancement: ")))
    rules.append(Rule("result_title", ("Correct Recommend Lens Enhance Sub GL",),
                      ("label", "Rec enhancement subs: ")))
    return rules


def _output_column(output: tuple, value: Column) -> Column:
    kind = output[0]
    if kind == "flag":
        _, text, if_equal, otherwise = output
        return F.when(value == F.lit(text), F.lit(if_equal)).otherwise(F.lit(otherwise))
    if kind == "label":
        return F.concat(F.lit(output[1]), value)
    if kind == "label_date":
        return F.concat(F.lit(output[1]), packed_date(value))
    if kind == "date":
        return packed_date(value)
    if kind == "time":
        return packed_time(value)
    if kind == "choose":
        _, column, values, then, otherwise = output
        return F.when(F.col(column).isin(*values), F.lit(then)).otherwise(F.lit(otherwise))
    raise ValueError(f"unknown rule output {kind!r}")


def _condition(rule: Rule) -> Column:
    cond = F.col(rule.column).isin(*rule.values)
    if rule.also is not None:
        cond = cond & F.col(rule.also[0]).isin(*rule.also[1])
    return cond


def recode(rules: Sequence[Rule], value: str = "result_val") -> Column:
    """One ``CASE`` column: first matching rule wins, else the raw value."""
    v = F.col(value)
    expr = None
    for rule in rules:
        cond, out = _condition(rule), _output_column(rule.output, v)
        expr = F.when(cond, out) if expr is None else expr.when(cond, out)
    return v if expr is None else expr.otherwise(v)


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _in(column: str, values) -> str:
    return f"{column} IN ({', '.join(_q(v) for v in values)})"


def _sql_date(v: str) -> str:
    return f"(substr({v}, 3, 4) || '-' || substr({v}, 7, 2) || '-' || substr({v}, 9, 2))"


def _sql_time(v: str) -> str:
    return f"(substr({v}, 11, 2) || ':' || substr({v}, 13, 2) || ':' || substr({v}, 15, 2))"


def recode_sql(rules: Sequence[Rule], value: str = "result_val") -> str:
    """The same rule set as SQL text (for reference queries)."""
    parts = ["CASE"]
    for rule in rules:
        cond = _in(rule.column, rule.values)
        if rule.also is not None:
            cond += " AND " + _in(rule.also[0], rule.also[1])
        kind = rule.output[0]
        if kind == "flag":
            _, text, a, b = rule.output
            out = f"CASE WHEN {value} = {_q(text)} THEN {_q(a)} ELSE {_q(b)} END"
        elif kind == "label":
            out = f"({_q(rule.output[1])} || {value})"
        elif kind == "label_date":
            out = f"({_q(rule.output[1])} || {_sql_date(value)})"
        elif kind == "date":
            out = _sql_date(value)
        elif kind == "time":
            out = _sql_time(value)
        else:
            _, column, values, then, otherwise = rule.output
            out = f"CASE WHEN {_in(column, values)} THEN {_q(then)} ELSE {_q(otherwise)} END"
        parts.append(f"WHEN {cond} THEN {out}")
    parts.append(f"ELSE {value} END")
    return "\n".join(parts)
