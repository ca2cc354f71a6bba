"""Winnowed fingerprints and benchmark passages."""

from __future__ import annotations

import re
from collections import defaultdict

from pyspark.sql import functions as F

from podium.llm import decontaminate, winnow

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def test_texts_that_share_a_long_run_share_a_fingerprint(spark):
    run = " ".join(f"r{i}" for i in range(11))  # k + w - 1 words
    rows = [(f"{'p ' * i}{run} q{i}", f"z{i} {run}{' y' * i}", "nothing alike in this text at all") for i in range(20)]
    found = winnow.compare_versions(spark.createDataFrame(rows, "a string, b string, c string"), "a", {"b": "near_b", "c": "near_c"}).collect()
    assert all(r.near_b > 0 and r.near_c == 0 for r in found)


def test_texts_without_spaces_are_compared_by_character(spark):
    # Made-up texts: runs of characters in place of sentences.
    rows = []
    for first in (0x4E00, 0x3041, 0x0E01, 0x20000):
        one, two, other = ("".join(chr(first + (i * step) % 43) for i in range(60)) for step in (1, 5, 11))
        rows.append((one + two, one + other, other))
    found = winnow.compare_versions(spark.createDataFrame(rows, "a string, b string, c string"), "a", {"b": "near_b", "c": "near_c"}).collect()
    assert all(0.2 < r.near_b < 0.8 and r.near_c == 0 for r in found)


def test_the_rightmost_of_equal_hashes_wins(spark):
    text = winnow.as_text(F.col("fingerprint"))
    row = winnow.fingerprint_texts(spark.createDataFrame([("same " * 12,)], "t string"), {"t": "fingerprint"}).select(text.alias("t")).first()
    assert [int(x.split("@")[1]) for x in row.t.split(",")] == [7, 8]


def test_contamination_matches_every_window(spark, docs, texts):
    long = WORD.findall(texts[3][1].translate(LOWER)) or ["none"]
    parts = [texts[i][1] for i in (4, 9, 16, 22, 31) if texts[i][1]]
    items = [(i, " ".join(p.split()[-14:])) for i, p in enumerate(parts)] + [(90, long[0]), (91, "a B"), (92, None), (93, "--"), (94, "A b")]
    windows = defaultdict(set)
    for i, text in items:
        w = WORD.findall((text or "").translate(LOWER))
        n = min(10, len(w))
        for at in range(len(w) - n + 1 if w else 0):
            windows[tuple(w[at:at + n])].add(str(i))
    expected = {}
    for i, text in texts:
        w = WORD.findall((text or "").translate(LOWER))
        hit, ids = set(), set()
        for n in {len(k) for k in windows}:
            for at in range(len(w) - n + 1):
                if found := windows.get(tuple(w[at:at + n])):
                    hit.update(range(at, at + n))
                    ids |= found
        expected[i] = (len(w), len(hit), sorted(ids), bool(hit))
    found = decontaminate.mark_contaminated(docs, spark.createDataFrame(items, "item_id int, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in found} == expected


def test_odd_rows_and_no_items(spark, odd_docs, no_docs):
    none = spark.createDataFrame([], "item_id int, text string")
    assert [r.contaminated for r in decontaminate.mark_contaminated(odd_docs, none).collect()] == [False] * 5
    assert decontaminate.mark_contaminated(no_docs, none).count() == 0
