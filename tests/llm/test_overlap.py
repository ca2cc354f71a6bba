"""Overlapping shingle sets against a comparison of all pairs. All texts are made up."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from podium.llm import overlap

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def all_pairs(texts, size, percent):
    sets, top = {}, {}
    for i, text in texts:
        w = (text or "").translate(LOWER).encode().split()
        sets[i] = {tuple(w[at:at + size]) for at in range(max(1, len(w) - size + 1))} if w else set()
        top[i] = i

    def root(i):
        return i if top[i] == i else root(top[i])

    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            top[high] = low
    return {i: (len(s), root(i)) for i, s in sets.items()}


def families(seed):
    """Texts in families of edits, many of them near the threshold, that share a passage with all others."""
    rng, out = random.Random(seed), []
    passage = [f"p{i}" for i in range(12)]
    for family in range(40):
        text = [f"f{family}w{rng.randrange(500)}" for _ in range(rng.choice([3, 6, 9, 20, 60, 300]))] + passage * (family % 3 > 0)
        for copy in range(rng.choice([1, 2, 5, 12])):
            own = text[:]
            for _ in range(rng.randrange(1 + len(text) // 20)):
                own[rng.randrange(len(own))] = f"new{rng.randrange(10**6)}"
            out.append(" ".join(own[: len(own) - rng.randrange(1 + len(own) // 8)]))
    rng.shuffle(out)
    return list(enumerate(out))


@pytest.mark.parametrize("size, percent, block", [(4, 85, overlap.BLOCK), (5, 80, 900)])
def test_groups_match_all_pairs(spark, size, percent, block):
    texts = families(size)
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts], "doc_id long, text string, `set` string").repartition(6)
    found = overlap.link_overlapping(docs, size, percent, block).collect()
    expected = all_pairs(texts, size, percent)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == expected
    assert 10 < len({c for _, c in expected.values()}) < len(expected)


def test_odd_texts(docs, texts, odd_docs, no_docs):
    found = overlap.link_overlapping(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == all_pairs(texts, 5, 80)
    linked = overlap.link_overlapping(odd_docs).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.n_shingles) for r in linked) == [(0, 0, 0), (0, 1, 46), (1, 1, 1), (1, 1, 46), (1, 1, 46)]
    assert overlap.link_overlapping(no_docs).count() == 0


def test_tree_keeps_all_that_may_be_alike():
    rng = np.random.default_rng(5)
    points = np.concatenate([rng.integers(0, 9, overlap.GROUPS) + rng.integers(0, 3, (k, overlap.GROUPS)) for k in (700, 1, 40, 300)])
    n, percent = points.sum(axis=1), 85
    tree = overlap.Points(points, n)
    for one in range(0, len(points), 97):
        wanted = rng.random(len(points)) < 0.7
        common = np.minimum(points, points[one]).sum(axis=1)
        expected = np.flatnonzero(wanted & ((100 + percent) * common >= percent * (n + n[one])))
        assert sorted(tree.search(points[one], n[one], wanted, percent)) == expected.tolist()
