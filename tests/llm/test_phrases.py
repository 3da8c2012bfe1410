"""Collocations against counting every phrase directly."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from chartwise.llm.phrases import Trie, collocations


def counted_phrases(rows, min_count, top):
    """The same report from counters that hold all phrases."""
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda x: x[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lowered):
            found = re.findall("[^ \t]+", piece)
            words[lang] += len(found)
            for size in range(1, 6):
                counts[lang].update(tuple(found[i:i + size]) for i in range(len(found) - size + 1))
    rows = []
    for lang in counts:
        often = {phrase: n for phrase, n in counts[lang].items() if n >= min_count}
        inner = {
            phrase[i:j] for phrase, n in often.items() for i in range(len(phrase)) for j in range(i + 1, len(phrase) + 1)
            if j - i < len(phrase) and n >= often[phrase[i:j]]}
        scored = []
        for phrase in often.keys() - inner:
            if len(phrase) > 1:
                cuts = [(often[phrase[:k]], often[phrase[k:]]) for k in range(1, len(phrase))]
                score, _, (left, right) = min(
                    (1000 * often[phrase] * words[lang] // (left * right), k, (left, right)) for k, (left, right) in enumerate(cuts))
                scored.append((-score, -often[phrase], " ".join(phrase).encode(), left, right))
        for rank, (score, n, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            rows.append((lang, rank, phrase.decode(), -n, left, right, words[lang], -score))
    return sorted(rows)


@pytest.fixture(scope="module")
def spoken(spark, texts):
    """Repeated words, phrases across punctuation, capitals beyond ASCII and missing languages."""
    rows = [(("en", "de", None)[i % 3], text, 1) for i, text in enumerate(texts)]
    rows += [("en", "New York, new york. NEW YORK\tÄra ära a a a a", 1)] * 7 + [("und", "a a a, a", 1), (None, None, 1)]
    return spark.createDataFrame(rows, "lang string, text string, word int").repartition(3).cache()


@pytest.mark.parametrize("trie_phrases", [1_000_000, 40])
def test_collocations_match_direct_counts(spoken, trie_phrases):
    want = counted_phrases([(r.lang, r.text) for r in spoken.collect()], 5, 50)
    got = collocations(spoken, min_count=5, top=50, trie_phrases=trie_phrases).collect()
    assert len(want) > 60 and sorted(map(tuple, got)) == want


def test_no_texts_no_phrases(spoken):
    assert collocations(spoken.filter("false")).collect() == []
    assert collocations(spoken.filter("text is null")).collect() == []


def test_trie_knows_its_phrases_only():
    draw = np.random.default_rng(3)
    phrases = np.unique(np.minimum(draw.zipf(1.3, (2000, 3)), 60).astype(np.int32), axis=0)
    trie = Trie(phrases, 60)
    ids = np.minimum(draw.zipf(1.3, 20_000), 60).astype(np.int32)
    ids[::9] = 0
    ends = dict(zip(map(tuple, phrases.tolist()), trie.ends.tolist(), strict=True))
    assert len(set(ends.values())) == len(phrases)
    assert trie.walk(ids, 3).tolist() == [ends.get(tuple(ids[i:i + 3].tolist()), 0) for i in range(len(ids))]
