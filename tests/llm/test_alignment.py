"""Alignment of two tokenizers against an overlay of all token ends."""

import hashlib
from collections import Counter, defaultdict
from itertools import accumulate

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from chartwise.llm.alignment import align_documents, aligned_blocks, linked_ids
from chartwise.llm.tokens import byte_pieces, tokenizer_path


def overlaid(text, a, pieces_a, b):
    """Links, groups and token counts of one text, token by token."""
    ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    pieces = [b.id_to_piece(i) for i in ids_b]
    bytes_b = [bytes([int(p[3:-1], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(ids_b, pieces)]
    if not text or b"".join(bytes_b) != (" " + text).encode():
        return [], [], 0, 0
    ends_a, ends_b = [*accumulate(len(pieces_a[i]) for i in ids_a)], [*accumulate(map(len, bytes_b))]
    owner_a = [i for i, size in zip(range(len(ids_a)), (len(pieces_a[x]) for x in ids_a)) for _ in range(size)]
    owner_b = [i for i, x in enumerate(bytes_b) for _ in x]
    links = [(ids_a[i], ids_b[j]) for i, j in dict.fromkeys(zip(owner_a, owner_b))]
    groups, last = [], 0
    for end in sorted({*ends_a} & {*ends_b}):
        sides = [[i for i, e in zip(ids, ends) if last < e <= end] for ids, ends in ((ids_a, ends_a), (ids_b, ends_b))]
        groups.append("|".join(",".join(map(str, side)) for side in sides))
        last = end
    return links, groups, len(ids_a), len(ids_b)


def test_alignment_matches_overlaid_tokens(docs, texts):
    paths = tokenizer_path(), tokenizer_path("piece_bpe_32k.model")
    a, b = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    pieces_a, _ = byte_pieces(a)
    short = docs.filter("doc_id <> " + str(len(texts) - 1)).unionByName(docs.filter("doc_id = 3"))
    short = short.unionByName(docs.sparkSession.createDataFrame(
        [(None, "▁ a piece's own mark", 1, "", 1, 1), (None, "a\n\n  b\té", 1, "", 1, 1)], docs.schema))
    rows = short.collect()
    made = [overlaid(r.text or "", a, pieces_a, b) for r in rows]
    counts = Counter(link for links, *_ in made for link in links)
    most = defaultdict(int)
    for (_, token), n in counts.items():
        most[token] = max(most[token], n)
    want = []
    for row, (links, groups, n_a, n_b) in zip(rows, made, strict=True):
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if n_a else ""
        best = sum(counts[x] == most[x[1]] for x in links)
        want.append((row.doc_id, n_a, n_b, len(groups), len(links), best, sum(counts[x] for x in links), digest))
    got = [tuple(r) for r in align_documents(short, *paths).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    pairs = linked_ids(aligned_blocks(short, *paths)).collect()
    assert {(r.a, r.b): r.n for r in pairs} == counts


def test_no_documents_no_alignment(no_docs):
    assert align_documents(no_docs, tokenizer_path(), tokenizer_path("piece_bpe_32k.model")).collect() == []
