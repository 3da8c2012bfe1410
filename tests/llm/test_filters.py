"""Quality rules, learned scores and licence scans."""

import random
import re
from collections import Counter

import pytest

from chartwise.llm import licenses, quality_model, quality_rules, toxicity


def plain_figures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_rule_figures_match_plain_counts(docs, texts, no_docs):
    rows = quality_rules.with_verdicts(docs, docs.filter("doc_id < 50")).collect()
    for r in rows:
        v = r.verdict
        n, chars, symbols, lines, repeated = plain_figures(texts[r.doc_id] or "")
        assert (v.n_words, v.word_chars, v.n_symbols, v.n_dup_lines, v.n_repeat_words) == (n, chars, symbols, lines, repeated)
        assert v.base_failed == (n < 50 or 100 * repeated > 50 * n)
    assert quality_rules.with_verdicts(no_docs, no_docs).count() == 0


@pytest.fixture(scope="module")
def judged(spark):
    """Made-up texts: every fifth is full of symbols, every fourth holds made-up insults."""
    draw = random.Random(2)
    words = ["".join(draw.choices("aeioulnrst", k=draw.randint(2, 8))) for _ in range(400)]
    rows = []
    for i in range(1200):
        text = draw.choices(words, k=draw.randint(60, 200))
        bad, rude = i % 5 == 0, i % 4 == 0
        if rude:
            for _ in range(3):
                text[draw.randrange(len(text))] = draw.choice(["grobble", "Gr0bble", "zwick", "zwіck"])  # a digit, a Cyrillic letter
        rows.append((i, " ".join(w + "%%%" * bad for w in text), int(not bad), int(rude)))
    return spark.createDataFrame(rows, "doc_id long, text string, good int, rude int").cache()


def test_ratio_tells_junk_from_trusted_texts(judged):
    kept = quality_rules.keep_good_documents(judged, judged.filter("good = 1 AND doc_id < 600"))
    assert kept.columns == judged.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in judged.filter("good = 1").collect()}


def right(scored, judged, label):
    rows = scored.join(judged.select("doc_id", label), "doc_id").filter("doc_id >= 900").collect()
    assert len(rows) == 300 and all(0 <= r.score <= 1 for r in rows)
    return sum((r.score >= 0.3) == bool(r[label]) for r in rows) / len(rows)


def test_quality_scores_on_held_out_texts(judged, docs, no_docs):
    labels = judged.filter("doc_id < 900").selectExpr("doc_id", "good AS label")
    assert right(quality_model.score_quality(judged, labels), judged, "good") > 0.97
    assert quality_model.score_quality(docs, labels.filter("false")).filter("score = 0.5").count() == docs.count()
    assert quality_model.score_quality(no_docs, labels).count() == 0


def test_toxicity_scores_on_held_out_texts(judged, docs, no_docs):
    labels = judged.filter("doc_id < 900").selectExpr("doc_id", "rude AS label")
    assert right(toxicity.score_toxicity(judged, labels), judged, "rude") > 0.97
    assert toxicity.score_toxicity(docs, labels.filter("false")).select("score").distinct().count() == 1
    assert toxicity.score_toxicity(no_docs, labels).count() == 0


def test_exceptions_cancel_the_entry_they_begin_with():
    entries = toxicity.automaton({"grob": 2.0, "grobian": 0.0})
    assert toxicity.density("Grobian street", entries) == 0
    assert toxicity.density("gr0b, street", entries) == 100
    assert toxicity.density("", entries) == 0 == toxicity.density("grob", None)


def test_harmless_phrases_cancel_the_entries_inside(spark):
    """Made-up insults: "grobal" is rude, but not in the name of a street or a stone."""
    rude = [(f"you are a grobal number{i} fool", 1) for i in range(60)]
    harmless = [(f"we met at Grobal Street number{i}", 0) for i in range(4)] + [(f"word{i} of the day", 0) for i in range(400)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rude + harmless, "text string, label int"))
    entries = toxicity.automaton(lexicon)
    assert "grobal street" in lexicon and not any("a grobal" in phrase for phrase in lexicon)
    assert toxicity.density("Near gr0bal street.", entries) == 0
    assert toxicity.density("You grobal, street", entries) > 0
    assert toxicity.density("grobal grobal street grobal", entries) == 2 * toxicity.density("grobal one two three", entries)


def test_isotonic_means_never_fall():
    assert quality_model.isotonic([0, 2, 1, 4], [2, 2, 2, 4]).tolist() == [0, 0.75, 0.75, 1]


def test_license_scan_finds_wording_in_place(spark, no_docs):
    full = licenses.LICENSES["MIT (full)"]
    rows = [
        (1, "Some words. Released under the MIT License.\nReleased under the MIT License."),
        (2, "intro " * 300 + full.replace("copy", "COPY", 1).replace("fee", "cost") + " outro" * 300),
        (3, "the license of the house under the tree was released"), (4, None), (5, ""), (1, "no license"),
    ]
    found = {(r.doc_id, r.license): r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert set(found) == {(1, "MIT"), (2, "MIT (full)")}
    assert (found[1, "MIT"].first_word, found[1, "MIT"].end_word) in {(2, 7), (7, 12)} and found[1, "MIT"].coverage == 1
    assert found[2, "MIT (full)"].first_word == 300
    assert licenses.scan_licenses(no_docs).count() == 0


def scanned(text):
    """License names in a text with the place of their best match."""
    words = licenses.words_of(text)
    templates = [licenses.Template(name, wording, licenses.TELLING.get(name, ())) for name, wording in licenses.LICENSES.items()]
    found = {t.name: t.find(words, set(words)) for t in templates}
    return {name: hit for name, hit in found.items() if hit}


@pytest.mark.parametrize("name", licenses.LICENSES)
@pytest.mark.parametrize("between", ["", "and this software, too, " * 3, "other words " * 200])
def test_repeated_notices_are_found(name, between):
    notice = licenses.LICENSES[name]
    size = len(licenses.WORD.findall(notice))
    text = f"Made-up product notices. {notice} {between} {notice} {between} {notice} More words follow the last of them."
    share, first, end = scanned(text)[name]
    assert share == 1 and end - first == size


def test_repeated_notices_with_changed_words_are_found():
    full = licenses.LICENSES["MIT (full)"]
    changed = [full.replace(a, "other") for a in ("sublicense", "merge", "charge")]
    share, first, end = scanned("before " * 9 + " between ".join(changed) + " behind" * 9)["MIT (full)"]
    assert 0.95 < share < 1 and end - first == len(licenses.WORD.findall(full))


@pytest.mark.parametrize("notice", [
    "Licensed under CC BY 4.0.", "Licensed under CC BY-SA 4.0.", "Licensed under CC BY-NC-SA 4.0.", "Licensed under CC BY-NC 3.0.",
    "Released under the BSD license.", "Released under the MIT-0 license.", "Licensed under the Apache License, Version 1.1.",
    "This work is licensed under the GNU General Public License, version 2.",
    "This work is licensed under the GNU General Public License, version 2. See section 3.",
    "This work is licensed under the GNU Lesser General Public License, version 3.",
    licenses.LICENSES["GPL (header)"].replace("General", "Affero General"),
])
def test_relatives_are_not_taken_for_a_license(notice):
    assert scanned(notice) == {} == scanned(f"Some words before. {notice} Some words behind. {notice} The end.")


@pytest.mark.parametrize("notice, name", [
    ("Released under the terms of the MIT licence", "MIT"), ("Licensed under the Apache License 2.0", "Apache-2.0"),
    ("Licensed under the Apache Software License, version 2.0", "Apache-2.0"),
    ("Licensed under Creative Commons BY-NC 4.0", "CC-BY-NC-4.0"),
    ("Licensed under CC BY 4.0 and, for pictures, licensed under CC BY-NC 4.0", "CC-BY-NC-4.0"),
    ("This work is licensed under the GNU General Public License (GPL), version 3", "GPL-3.0"),
    ("This work is licensed under the GNU General Public License 3.0", "GPL-3.0"),
])
def test_other_ways_to_name_a_license_are_found(notice, name):
    assert set(scanned(notice)) == {name} == set(scanned(f"Some words before. {notice}. Some words behind."))
