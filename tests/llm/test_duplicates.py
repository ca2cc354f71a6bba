"""Lines, passages and near duplicates against plain-Python versions."""

from __future__ import annotations

from collections import defaultdict
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from podium.llm import lines, near, passages
from podium.llm.words import sequence_hashes, word_hashes

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return (text or "").encode().split()


@pytest.mark.parametrize("frequent", [lines.FREQUENT, 30, 1])
def test_common_lines_stay_in_the_last_document_only(docs, texts, frequent, monkeypatch):
    monkeypatch.setattr(lines, "FREQUENT", frequent)

    def key(line):
        return line.strip(" \t\n\x0b\f\r").translate(LOWER)

    holders = defaultdict(set)
    for i, text in texts:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20:
                holders[key(line)].add(i)
    found = {r.doc_id: r for r in lines.drop_common_lines(docs, min_docs=3, min_chars=20).collect()}
    assert len(found) == len(texts)
    for i, text in texts:
        every = (text or "").split("\n")
        kept = [x for x in every if len(holders.get(key(x), ())) < 3 or max(holders[key(x)]) == i]
        assert (found[i].n_lines, found[i].n_dropped, found[i].kept_text) == (len(every), len(every) - len(kept), "\n".join(kept))
        assert found[i]["size"] == "kept as it is" and found[i]["_key"] == i


def test_repeated_passages_go_to_the_word(docs, texts):
    seen, expected = set(), {}
    for i, text in texts:
        w = words(text)
        gone = [False] * len(w)
        for at in range(len(w) - 19):
            run = tuple(w[at:at + 20])
            if run in seen:
                gone[at:at + 20] = [True] * 20
            seen.add(run)
        expected[i] = (len(w), sum(gone), b" ".join(x for x, g in zip(w, gone) if not g).decode())
    found = passages.drop_repeated_passages(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found} == expected


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = {}
    for i, text in texts:
        w = words((text or "").translate(LOWER))
        sets[i] = {tuple(w[at:at + 5]) for at in range(max(1, len(w) - 4))} if w else set()
    top = {i: i for i in sets}

    def root(i):
        return i if top[i] == i else root(top[i])

    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            top[high] = low
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near.link_near_duplicates(docs).collect()}
    assert found == {i: (len(s), root(i), root(i) == i) for i, s in sets.items()}
    assert any(root(i) != i for i in sets)


def test_copies_linked_through_one_original_only(spark):
    original = [f"w{i}" for i in range(300)]
    rows = [(100, " ".join(original))]
    for i in range(60):  # each copy has 25 words of its own: like the original, but not like most other copies
        at = i * 37 % 270
        rows.append((i, " ".join(original[:at] + [f"c{i}x{j}" for j in range(25)] + original[at + 25:])))
    found = near.link_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in found} == {0} and len(found) == 61


def test_repeated_and_null_ids(odd_docs):
    cut = passages.drop_repeated_passages(odd_docs).collect()
    # The NULL id comes first, so its text stays whole and both copies of document 1 lose theirs.
    assert sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in cut) == [(0, 0, 0), (0, 50, 0), (1, 3, 0), (1, 50, 50), (1, 50, 50)]
    linked = near.link_near_duplicates(odd_docs).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.n_shingles) for r in linked) == [(0, 0, 0), (0, 1, 46), (1, 1, 1), (1, 1, 46), (1, 1, 46)]
    assert lines.drop_common_lines(odd_docs, min_docs=2).count() == 5


def test_no_documents(no_docs):
    assert passages.drop_repeated_passages(no_docs).count() == near.link_near_duplicates(no_docs).count() == lines.drop_common_lines(no_docs).count() == 0


def test_a_phrase_that_all_documents_share_removes_nothing_else(spark):
    # A made-up phrase whose hash is so small that it is the minimizer of every run around it.
    phrase = min((" ".join(f"a{i}b{j}" for j in range(8)) for i in range(20_000)), key=lambda p: sequence_hashes(word_hashes(pa.array([p]))[0], 8)[0])
    own = F.concat_ws(" ", F.transform(F.sequence(F.lit(0), F.lit(11)), lambda i: F.concat_ws("x", F.col("id"), i)))
    docs = spark.range(60_000).select(F.col("id").alias("doc_id"), F.concat_ws(" ", own, F.lit(phrase), F.reverse(own)).alias("text"))
    for some in (docs, docs.where("doc_id < 200")):
        found = passages.drop_repeated_passages(some).agg(F.sum("n_words"), F.sum("n_removed")).first()
        assert tuple(found) == (32 * some.count(), 0)
    again = docs.unionByName(docs.where("doc_id % 1000 = 0").withColumn("doc_id", F.col("doc_id") + 100_000))
    gone = passages.drop_repeated_passages(again).where("n_removed > 0").select("doc_id", "n_removed").collect()
    assert sorted(map(tuple, gone)) == [(100_000 + i, 32) for i in range(0, 60_000, 1000)]
