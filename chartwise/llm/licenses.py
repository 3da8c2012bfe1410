"""License scans: patience alignment of documents with the wording of known licenses.

Words that occur exactly once in both the text and the template are anchors. The longest
increasing run of anchors fixes the alignment, and the gaps between them are aligned the same
way. A license is reported where enough of its words are found in order.

Where a text holds a notice several times, none of its words is unique. Each occurrence of one of
the template's words then serves as a given anchor, and the text around it is aligned alone.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartwise.llm.texts import bound_batches, texts
from chartwise.sources.tables import read_table

MIN_COVERAGE = 0.8
WORD = re.compile(r"\w+")

# Standard wording of license notices.
LICENSES = {
    "MIT": "Released under the MIT License.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "MIT (full)": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions: The above copyright notice and this permission notice shall be included in all "
        "copies or substantial portions of the Software."
    ),
    "Apache-2.0 (header)": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0. Unless required by applicable law or agreed to in writing, "
        "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR "
        "CONDITIONS OF ANY KIND, either express or implied."
    ),
    "GPL (header)": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version."
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met: Redistributions of source code must retain the above copyright "
        "notice, this list of conditions and the following disclaimer."
    ),
}

# Phrases that tell a license from its relatives, such as CC BY-NC from CC BY-NC-SA. All their words
# have to be there, with no foreign word between them. Phrases behind the first go on from wording
# that matches, too: "version 3" counts, "section 3" doesn't.
TELLING = {
    "MIT": ("MIT License",),
    "Apache-2.0": ("Apache", "2.0"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "CC-BY-NC-4.0": ("BY-NC 4.0",),
    "Apache-2.0 (header)": ("Apache", "2.0"),
    "GPL (header)": ("GNU General Public License",),
}


def words_of(text: str) -> list[str]:
    """Lower-case words, with one spelling of "license"."""
    return WORD.findall(text.lower().replace("licence", "license"))


def in_order(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs, sorted by their first place, whose second places increase."""
    ends: list[int] = []
    last: list[int] = []
    before: list[int] = []
    for i, (_, place) in enumerate(pairs):
        at = bisect_left(ends, place)
        before.append(last[at - 1] if at else -1)
        ends[at:at + 1], last[at:at + 1] = [place], [i]
    run, i = [], last[-1] if last else -1
    while i >= 0:
        run.append(pairs[i])
        i = before[i]
    return run[::-1]


def align(text: list[str], template: list[str], given: tuple[int, int] | None = None) -> list[tuple[int, int]]:
    """Places of matching words in both lists, in order; ``given`` is a match to start from."""
    found: list[tuple[int, int]] = []
    gaps = [(0, len(text), 0, len(template))]
    if given:
        found, (i, j) = [given], given
        gaps = [(0, i, 0, j), (i + 1, len(text), j + 1, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        # Words go on from a match; the text's own ends say nothing about where a notice begins.
        while c and a < b and c < d and text[a] == template[c]:
            found.append((a, c))
            a, c = a + 1, c + 1
        while d < len(template) and a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            found.append((b, d))
        if a == b or c == d:
            continue
        here, there = Counter(text[a:b]), Counter(template[c:d])
        place = {template[j]: j for j in range(c, d) if there[template[j]] == 1}
        anchors = in_order([(i, place[text[i]]) for i in range(a, b) if text[i] in place and here[text[i]] == 1])
        found += anchors
        if anchors:
            for (i, j), (k, m) in zip([(a - 1, c - 1), *anchors], [*anchors, (b, d)]):
                gaps.append((i + 1, k, j + 1, m))
    return sorted(found)


class Template:
    def __init__(self, name: str, wording: str, telling: Sequence[str] = ()):
        self.name, self.words = name, words_of(wording)
        # Places of the telling words; all but the first directly follow a matching word.
        self.telling: list[int] = []
        for word in words_of(" ".join(telling)):
            self.telling.append(self.words.index(word, self.telling[-1] + 1 if self.telling else 0))
        self.counts = Counter(self.words)
        # Its least everyday words; a text holds the license only near some of them.
        self.marks = {w for w in self.counts if len(w) > 3 or w.isdigit()}
        self.reach = len(self.words) // 2 + 4
        # Most words that a notice may lack.
        self.spare = sum(n / len(self.words) >= MIN_COVERAGE for n in range(len(self.words)))

    def regions(self, words: list[str]) -> Iterator[tuple[int, int]]:
        """Stretches of a text that lie near the template's marks."""
        places = [i for i, w in enumerate(words) if w in self.marks]
        start = 0
        for i in range(1, len(places) + 1):
            if i == len(places) or places[i] - places[i - 1] > self.reach:
                yield max(0, places[start] - self.reach), places[i - 1] + self.reach + 1
                start = i

    def copies(self, words: list[str]) -> Iterator[tuple[int, int, tuple[int, int]]]:
        """Stretches around single occurrences of a template word, and that match within them.

        A notice lacks at most ``spare`` words, so one word more finds each of its copies.
        """
        places: dict[str, list[int]] = {w: [] for w, n in self.counts.items() if n == 1}
        for i, w in enumerate(words):
            if w in places:
                places[w].append(i)
        telling = {self.words[j] for j in self.telling}
        for word in sorted(places, key=lambda w: (len(places[w]), w not in telling))[:self.spare + 1]:
            at, j = places[word], self.words.index(word)
            for before, i, behind in zip([-1, *at], at, [*at[1:], len(words)]):
                start = max(before + 1, i - 2 * j - self.reach)
                end = min(behind, i + 2 * (len(self.words) - j) + self.reach)
                near = set(words[start:end])
                if sum(w not in near for w in self.words) <= self.spare:
                    yield start, end, (i - start, j)

    def told(self, pairs: list[tuple[int, int]]) -> bool:
        """Whether matches hold the telling words with no foreign word before any but the first."""
        at = {j: i for i, j in pairs}
        matched = {i for i, _ in pairs}
        return all(j in at for j in self.telling) and all(at[j] - 1 in matched for j in self.telling[1:])

    def find(self, words: list[str], vocabulary: set[str]) -> tuple[float, int, int] | None:
        """Best coverage and the words from the first to behind the last match."""
        if sum(w not in vocabulary for w in self.words) > self.spare:
            return None
        best = None
        for start, end, given in chain(((*r, None) for r in self.regions(words)), self.copies(words)):
            pairs = align(words[start:end], self.words, given)
            first = 0
            for i in range(1, len(pairs) + 1):
                if i == len(pairs) or pairs[i][0] - pairs[i - 1][0] > self.reach:
                    share = (i - first) / len(self.words)
                    if share >= MIN_COVERAGE and (best is None or share > best[0]) and self.told(pairs[first:i]):
                        best = share, start + pairs[first][0], start + pairs[i - 1][0] + 1
                    first = i
            if best and best[0] == 1:
                break
        return best


def scan_licenses(
    docs: DataFrame, licenses: dict[str, str] = LICENSES, telling: dict[str, Sequence[str]] = TELLING,
) -> DataFrame:
    """One row for every license found in a row of ``docs``: ``doc_id``, ``license``, ``coverage``,
    ``first_word`` and ``end_word`` (word places of the best match).

    ``telling`` names phrases of a license's wording that a text has to hold unbroken. Letter case,
    punctuation and the spelling "licence" don't matter. Null and empty texts hold no license; repeated rows
    are reported alike. Needs ``doc_id`` and ``text``; other columns are ignored.
    """
    bound_batches(docs.sparkSession)
    kind = "array<struct<license: string, coverage: double, first_word: int, end_word: int>>"

    @F.arrow_udf(kind)
    def found(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        templates = [Template(name, wording, telling.get(name, ())) for name, wording in licenses.items()]
        fields = pa.struct({"license": pa.string(), "coverage": pa.float64(), "first_word": pa.int32(), "end_word": pa.int32()})
        for column in columns:
            rows = []
            for text in texts(column):
                words = words_of(text)
                vocabulary = set(words)
                hits = [(t.name, t.find(words, vocabulary)) for t in templates]
                rows.append([dict(zip(fields.names, (name, *hit))) for name, hit in hits if hit])
            yield pa.array(rows, pa.list_(fields))

    return docs.select("doc_id", F.explode(found("text")).alias("hit")).select("doc_id", "hit.*")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Every license notice in the documents."""
    return scan_licenses(read_table(spark, root, "documents"))
