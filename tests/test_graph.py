"""Connected components against union-find on memberships made here."""

import random

from podium.operators.graph import component_sizes, connected_components


def _union_find(nodes, membership):
    parent = {n: n for n in nodes}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    groups = {}
    for n, g in membership:
        groups.setdefault(g, []).append(n)
    for members in groups.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_match_union_find(spark):
    rng = random.Random(1)
    nodes = list(range(1, 60))
    membership = [(n, f"g{rng.randint(0, 25)}") for n in nodes if n % 7 != 0 for _ in range(rng.randint(1, 2))]
    membership += [(100 + i, f"chain{i}") for i in range(10)] + [(101 + i, f"chain{i}") for i in range(10)]
    nodes += list(range(100, 111)) + [999]  # 999 belongs to no group
    nd = spark.createDataFrame([(n,) for n in nodes], "node long")
    md = spark.createDataFrame(membership, "node long, group string")
    got = {r.node: (r.component, r.size) for r in component_sizes(connected_components(nd, md)).collect()}
    want = _union_find(nodes, membership)
    sizes = {}
    for c in want.values():
        sizes[c] = sizes.get(c, 0) + 1
    assert got == {n: (c, sizes[c]) for n, c in want.items()}
