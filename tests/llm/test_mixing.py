"""Source mixes: shares, limits and repeatability."""

import pytest

from chartwise.llm import mixing


@pytest.fixture(scope="module")
def sources(spark):
    """A source with most of the words, a tiny one, an empty one, a missing one, repeated rows and ids."""
    rows = [(i, "big", "w " * (i % 90)) for i in range(900)] + [(i, "long", "w\t" * 5000) for i in range(3)]
    rows += [(i, "tiny", "one two") for i in range(4)] + [(1, "tiny", "one two"), (None, "tiny", "one two")]
    rows += [(5, "wordless", " \n"), (6, "wordless", None), (7, None, "x y z"), (None, None, "x y z")]
    return spark.createDataFrame([(*r, 9) for r in rows], "doc_id long, source string, text string, size int").cache()


def level_shares(sizes, weights, passes):
    """Shares by handing out what is too much for a source again and again."""
    full, left = {}, dict(weights)
    while True:
        rest = sum(sizes.values()) - sum(full.values())
        share = {s: rest * w / sum(left.values()) for s, w in left.items()}
        over = [s for s in left if share[s] > passes * sizes[s]]
        if not over:
            return full | share
        for s in over:
            full[s] = passes * sizes[s]
            del left[s]


@pytest.mark.parametrize("range_rows", [100_000, 50])
def test_every_source_gets_its_share(sources, monkeypatch, range_rows):
    monkeypatch.setattr(mixing, "RANGE_ROWS", range_rows)
    got = mixing.mix_documents(sources, (1, 2, 3)).collect()
    assert len(got) == sources.count()
    totals = {"big": sum(i % 90 for i in range(900)), "long": 15_000, "tiny": 12, "wordless": 0, None: 6}
    shares = level_shares(totals, dict(zip(totals, (1, 2, 3, 1, 2))), 3)
    assert sum(r.taken for r in got) == sum(totals.values())
    assert all(0 <= r.taken <= 3 * r.size for r in got)
    by_size = {size: source for source, size in totals.items()}
    for size, source in by_size.items():
        rows = [r for r in got if r.source_size == size]
        assert all(r.target == pytest.approx(shares[source]) for r in rows)
        assert abs(sum(r.taken for r in rows) - shares[source]) <= 1 + shares[source] / 100


def test_mix_is_repeatable(sources):
    first, second = (sorted(map(str, mixing.mix_documents(x, (1, 2, 3)).collect())) for x in (sources, sources.repartition(7)))
    assert first == second


def test_empty_mix(sources):
    assert mixing.mix_documents(sources.filter("false"), (1,)).collect() == []
    assert {r.taken for r in mixing.mix_documents(sources.filter("source = 'wordless'"), (1,)).collect()} == {0}
