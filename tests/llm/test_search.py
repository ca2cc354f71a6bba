"""Ranked documents against scores of every pair. All texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from podium.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def every_pair(docs, items, k=20):
    counts = {i: Counter(terms(t)) for i, t in docs}
    total, words = sum(bool(c) for c in counts.values()), sum(c.total() for c in counts.values())
    holders = Counter(t for c in counts.values() for t in c)
    out = []
    for item, text in items:
        found = []
        for doc, count in counts.items():
            m = 100 - 25 + 25 * count.total() * total // words
            score = 0
            for t in terms(text):
                weight = math.floor(1000 * math.log((2 * total + 2) / (2 * holders[t] + 1)))
                score += weight * (1_000_000_000 * count[t] // (1000 * count[t] + 12 * m))
            if score > 0:
                found.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(found)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("limits", [{}, {"TERMS": 12, "CELLS": 1000, "PAGE": 2, "PASS_BYTES": 900}])
def test_ranks_match_every_pair(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(search, name, value)
    rng = random.Random(8)
    words = [f"w{i}" if i % 4 else f"É{i}x" for i in range(300)]
    docs = [(i, " ".join(words[min(299, int(rng.paretovariate(0.6)) - 1)] for _ in range(rng.choice([1, 5, 40, 200])))) for i in range(600)]
    docs += [(600, None), (601, ""), (602, " -- !"), (603, docs[3][1].upper()), (604, docs[3][1]), (605, "w1-w2 " * 20_000)]
    items = [(f"q{i}", " ".join(rng.choices(words, k=rng.choice([1, 3, 25])))) for i in range(40)]
    items += [("none", None), ("empty", ""), ("unknown", "nowhere"), ("frequent", "w1 W1 w1 w2,w3"), ("long", docs[5][1])]
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, score string").repartition(5)
    found = search.rank_documents(frame, spark.createDataFrame(items, "item_id string, text string"))
    assert sorted(map(tuple, found.collect())) == every_pair(docs, items)


def test_odd_rows(odd_docs, no_docs, spark):
    items = spark.createDataFrame([(1, "v1 v2 other"), (1, "v1 v2 other"), (None, "text")], "item_id int, text string")
    found = search.rank_documents(odd_docs, items).collect()
    assert sorted((r.item_id or 0, r["rank"], r.doc_id or 0) for r in found) == [(0, 1, 1), *((1, i, d) for i, d in ((1, 1), (2, 1), (3, 1), (4, 0)) for _ in "ab")]
    assert search.rank_documents(no_docs, items).count() == search.rank_documents(odd_docs, items.limit(0)).count() == 0
