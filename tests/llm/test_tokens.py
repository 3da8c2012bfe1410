"""Encoding, packing and sharding against direct computation."""

import hashlib
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from chartwise.llm import packing, shards, tokens, transducer


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokens.tokenizer_path())


def test_encoder_equals_the_tokenizer(tokenizer, texts):
    draw = random.Random(1)
    odd = ["".join(draw.choices(" \n\t \x1c\x85ab é1'.,s\0", k=draw.randint(0, 12))) for _ in range(3000)]
    odd += ["a   b\n  c", "don't  I'll", "x<|endoftext|> y", *(t or "" for t in texts)]
    words = sorted({w for t in odd for w in tokens.split_words(t) if w})[::3]
    lexicon = tokens.compile_lexicon(words, tokens.tokenizer_path())
    encoder = tokens.Encoder(tokens.tokenizer_path(), lexicon)
    for text, block in zip(odd, encoder.encode(pa.array(odd)), strict=True):
        ids = np.frombuffer(block, "<u4").tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids
        assert tokens.decode(ids, encoder.pieces) == tokenizer.decode(ids, skip_special_tokens=False)


def test_transducer_finds_its_words_only():
    entries = {b"walking": [1, 2], b"talking": [3], b"walk": [4], b"talked": [5, 6, 7], "é".encode(): [8]}
    found = transducer.Transducer(transducer.compile_words(entries))
    words = [*entries, b"", b"wal", b"talkin", b"walkings", b"x"]
    got = [None if x is None else np.frombuffer(x, np.uint32).tolist() for x in found.find(words)]
    assert got == [*entries.values(), None, None, None, None, None]
    assert transducer.Transducer(transducer.compile_words({})).find([b"a"]) == [None]


def test_token_digests(docs, texts, tokenizer, no_docs):
    got = {r.doc_id: r for r in tokens.token_digests(docs, tokens.tokenizer_path()).collect()}
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert tokens.token_digests(no_docs, tokens.tokenizer_path()).count() == 0


def test_packing_places_every_token_once(docs, texts, tokenizer, no_docs):
    rows = packing.pack_documents(docs, tokens.tokenizer_path()).collect()
    by_doc, by_window = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_window[r.sequence_id].append(r)
    for i, text in enumerate(texts):
        ids, at = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], 0
        for r in sorted(by_doc[i], key=lambda r: r.start):
            piece = np.array(ids[at:at + r.length], "<u4").tobytes()
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(piece))
            at += r.length
        assert at == len(ids)
    for pieces in by_window.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == [sum(r.length for r in pieces[:i]) for i in range(len(pieces))]
        assert sum(r.length for r in pieces) <= packing.WINDOW
    assert packing.pack_documents(no_docs, tokens.tokenizer_path()).count() == 0


def test_neighbours_share_rare_tokens():
    row = lambda ids: {"terms": np.array(ids, "<u4").tobytes(), "counts": np.ones(len(ids), "<u4").tobytes(), "n_tokens": 10}
    idf = np.array([0.1, 5, 4, 3])
    index = packing.Index([row([0, 1]), row([0, 2]), row([0, 1, 2]), row([0])], idf, 10.0)
    assert index.neighbours(0, np.array([False, True, True, True])) == [2, 1, 3]
    assert index.neighbours(0, np.array([False, False, False, True])) == [3]


@pytest.mark.parametrize("own", [0, 20])
def test_short_neighbours_fill_a_window(own):
    """Every other document shares a term, which may be lighter than many of its ``own``."""
    rows = []
    for i in range(400):
        ids = np.array([i % 2, *range(2 + own * i, 2 + own * (i + 1))], "<u4")
        rows.append({"terms": ids.tobytes(), "counts": np.ones(len(ids), "<u4").tobytes(), "n_tokens": 16})
    idf = np.array([1.0, 1.0, *[5.0] * 400 * own])
    window = next(packing.pack(rows, idf, 16.0))
    assert sum(n for *_, n in window) > packing.WINDOW - packing.GRID and all(i % 2 == 0 for i, _, _ in window)


@pytest.mark.parametrize("count, slack", [(8, 0.0), (3, 0.1), (1, 0.0)])
def test_shards_keep_their_bounds(docs, texts, count, slack):
    rows = shards.assign_shards(docs, count, slack=slack).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    sizes = Counter(r.shard for r in rows)
    assert max(sizes.values()) <= len(texts) * (1 + slack) / count + 1
    assert slack or max(sizes.values()) - min(sizes.values()) <= 1
    for shard, n in sizes.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))
    for r in rows:
        raw = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(raw) + 1, zlib.crc32(raw))


def test_one_more_shard_moves_few_documents():
    counts = {arc: 10 for arc in range(shards.ARCS)}
    place = lambda n: {(a, r): s for a, first, end, s, _ in shards.plan_ring(counts, n, 256, 0.0) for r in range(first, end)}
    before, after = place(8), place(9)
    moved = sum(before[k] != after[k] for k in before) / len(before)
    assert moved < 0.3  # 1/9 is the least possible; dealing anew by remainder moves 8/9


def test_shards_of_odd_tables(odd_ids, no_docs):
    assert shards.assign_shards(odd_ids, 2).count() == 5
    assert shards.assign_shards(no_docs, 8).count() == 0


def test_lexicon_takes_words_above_a_count(spark):
    rows = [("x " * 40 + "yy " * 9 + "zz " * 3 + "once",), (None,), ("y" * 30,)]
    docs = spark.createDataFrame(rows, "text string")
    assert set(tokens.frequent_words(docs)) == {" x", " yy", " zz"}
    assert set(tokens.frequent_words(docs, words=2)) == {" x", " yy"}
    assert tokens.frequent_words(docs.filter("false")) == []
