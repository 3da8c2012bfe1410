import random

from chartwise.operators.components import connected_components
from chartwise.operators.hierarchy import resolve_roots


def _brute_roots(parent):
    out = {}
    for node in parent:
        seen, cur, depth = set(), node, 0
        while parent.get(cur) is not None and cur not in seen:
            seen.add(cur)
            cur, depth = parent[cur], depth + 1
        out[node] = (None, None, True) if parent.get(cur) is not None else (cur, depth, False)
    return out


def test_resolve_roots_matches_walk(spark):
    rng = random.Random(7)
    parent = {}
    for n in range(1, 200):
        parent[n] = rng.randrange(1, n) if n > 3 and rng.random() < 0.8 else None
    # A three-node cycle and a chain leading into it.
    parent.update({300: 301, 301: 302, 302: 300, 303: 300, 304: 303})
    edges = spark.createDataFrame([(k, v) for k, v in parent.items()], "node long, parent long")
    got = {r["node"]: (r["root"], r["depth"], r["in_cycle"]) for r in resolve_roots(edges).collect()}
    assert got == _brute_roots(parent)


def _brute_components(pairs):
    groups = {}
    for node, key in pairs:
        groups.setdefault(key, set()).add(node)
    comp = {n: n for n, _ in pairs}

    def find(x):
        while comp[x] != x:
            comp[x] = comp[comp[x]]
            x = comp[x]
        return x

    for members in groups.values():
        members = sorted(members)
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                comp[max(a, b)] = min(a, b)
    labels = {n: min(x for x in comp if find(x) == find(n)) for n in comp}
    sizes = {}
    for n, lab in labels.items():
        sizes[lab] = sizes.get(lab, 0) + 1
    return {n: (lab, sizes[lab]) for n, lab in labels.items()}


def test_components_match_union_find(spark):
    rng = random.Random(3)
    pairs = [(f"p{rng.randrange(60):02d}", f"k{rng.randrange(45)}") for _ in range(80)]
    # A long chain p90 - p91 - ... - p99 through shared keys, and a lone account.
    pairs += [(f"p9{i}", f"c{i}") for i in range(10)] + [(f"p9{i + 1}", f"c{i}") for i in range(9)]
    pairs += [("q00", "solo")]
    df = spark.createDataFrame(pairs, "node string, key string")
    got = {r["node"]: (r["component"], r["size"]) for r in connected_components(df).collect()}
    assert got == _brute_components(pairs)
