"""Exact, near and passage deduplication against brute force."""

import hashlib
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from chartwise.llm import exact_dedup, repeats, simhash


def test_exact_duplicates_match_grouping_by_text(docs, texts):
    norm = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for t in texts]
    best = {}
    for i, t in enumerate(texts):
        best.setdefault(norm[i], []).append((-len(t or ""), i))
    got = {r.doc_id: r for r in exact_dedup.exact_duplicates(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(norm):
        keep = min(best[text])[1]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (keep, len(best[text]), keep == i)
        assert got[i].digest == hashlib.sha256(text.encode()).hexdigest()


def test_texts_that_share_a_digest_stay_apart(docs):
    want = {(r.doc_id, r.keep_id, r.group_size) for r in exact_dedup.exact_duplicates(docs).collect()}
    short = exact_dedup.exact_duplicates(docs, digest=lambda text: F.substring(F.sha2(text.cast("binary"), 256), 1, 1))
    assert {(r.doc_id, r.keep_id, r.group_size) for r in short.collect()} == want


def test_exact_duplicates_with_odd_ids(odd_ids, no_docs):
    rows = sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(odd_ids).collect()), key=repr)
    assert rows == sorted([(2, 2, 1, True), (7, 7, 3, True), (7, 7, 3, True), (None, 7, 3, False), (None, None, 1, True)], key=repr)
    assert exact_dedup.exact_duplicates(no_docs).count() == 0


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(bits, distance):
    labels = list(range(len(bits)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(bits):
            for j, b in enumerate(bits):
                if (a ^ b).bit_count() <= distance and labels[j] > labels[i]:
                    labels[j], changed = labels[i], True
    return labels


def test_near_duplicates_match_all_pairs(docs, texts):
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    bits = [plain_fingerprint(t) for t in texts]
    assert [got[i].bits % 2**64 for i in range(len(texts))] == bits
    assert [got[i].component_id for i in range(len(texts))] == plain_components(bits, 3)


@pytest.mark.parametrize("members, loose_bits", [(5, 8), (60, 14), (200, 22), (200, 60)])
def test_large_cells_link_like_all_pairs(members, loose_bits):
    draw = np.random.default_rng(members + loose_bits)
    flips = np.uint64(1) << draw.choice(64, loose_bits, replace=False).astype(np.uint64)
    bits = np.unique([np.bitwise_xor.reduce(flips[draw.random(loose_bits) < 0.2], initial=np.uint64(9)) for _ in range(members)])
    assert simhash.link_large_cell(bits, 3).tolist() == plain_components([int(b) for b in bits], 3)


def test_near_duplicates_with_odd_ids(odd_ids, no_docs):
    found = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(odd_ids).collect()}
    assert found == {(7, 7), (None, 7), (None, None), (2, 2)}
    assert simhash.near_duplicates(no_docs).count() == 0
    assert simhash.drop_near_duplicates(no_docs).columns == no_docs.columns


@pytest.mark.parametrize("drop", [exact_dedup.drop_exact_duplicates, simhash.drop_near_duplicates])
def test_one_row_of_each_group_stays(drop, odd_ids, docs):
    assert sorted(map(tuple, drop(odd_ids).collect()), key=repr) == [(2, "other"), (7, "same words here"), (None, None)]
    # An id with two texts, one of which loses to another id; and a null id beside it.
    rows = [(1, "one text", "a"), (3, "one text", "b"), (3, "quite another", "c"), (3, "quite another", "c"), (None, None, "d"), (None, "last", "e")]
    left = drop(docs.sparkSession.createDataFrame(rows, "doc_id long, text string, digest string"))
    assert sorted(r.digest for r in left.collect()) == ["a", "c", "d", "e"]
    once, twice = drop(docs), drop(docs.union(docs))
    assert once.columns == twice.columns == docs.columns
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def plain_repeats(texts):
    first, out = {}, []
    for i, text in enumerate(t.encode() for t in texts):
        gone = bytearray(len(text))
        for p in range(len(text) - 49):
            if first.setdefault(text[p:p + 50], i) < i:
                gone[p:p + 50] = b"\1" * 50
        out.append((bytes(b for b, g in zip(text, gone) if not g), sum(gone), len(re.findall(b"\1+", bytes(gone)))))
    return out


def test_repeats_match_a_table_of_all_strings(docs, texts):
    got = {r.doc_id: r.unrepeated for r in repeats.with_unrepeated(docs).collect()}
    want = plain_repeats([t or "" for t in texts])
    assert sum(w[1] for w in want) > 10_000
    assert [(bytes(got[i].kept), got[i].n_removed, got[i].n_spans) for i in range(len(texts))] == want


def test_removed_repeats_leave_columns_and_new_texts(docs, texts, odd_ids, no_docs):
    left = {r.doc_id: r.text for r in repeats.remove_repeats(docs).collect()}
    want = plain_repeats([t or "" for t in texts])
    assert all(left[i] == want[i][0].decode("utf-8", "ignore") for i in left)
    assert set(range(len(texts))) - set(left) == {i for i, w in enumerate(want) if w[1] and not w[0].strip()}
    assert repeats.remove_repeats(odd_ids).count() == 5
    assert repeats.remove_repeats(no_docs).count() == 0 and repeats.remove_repeats(docs).columns == docs.columns
