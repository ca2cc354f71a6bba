"""Stages of the corpus pipeline: what they keep."""

from __future__ import annotations

import corpus_pipeline


def test_documents_without_language_labels_stay(spark):
    texts = ["the river and the hill", "река и холм", None, "", "12 - 3", "😀 ٣"]
    for label in (None, "und"):
        docs = spark.createDataFrame([(i, t, label) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
        assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {0, 1}


def test_short_benchmark_answers_drop_no_document(spark, tmp_path):
    # Made-up items and documents.
    eight, chinese = "which river runs past the old glass tower", "哪条河流经过城里那座古老的玻璃塔"
    items = [(1, "yes"), (2, "New York"), (3, "the red hill"), (4, eight), (5, chinese), (6, None)]
    spark.createDataFrame(items, "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = ["yes yes yes yes yes yes yes yes yes yes yes", "in New York, yes, the red hill", f"asked {eight} today", f"a {chinese} b", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.benchmark_passages(spark, docs, str(tmp_path)).collect()} == {0, 1, 4}


def test_every_stage_keeps_columns_of_any_name(spark, tmp_path):
    # Made-up documents; the extra columns have names that stages use inside or for their results.
    names = ["_id", "_text", "_language", "size", "target", "n_words", "other", "copies", "part", "taken", "kept", "contaminated", "component", "a.b"]
    spark.createDataFrame([(1, "a question that no document has in it at all")], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = [" ".join(f"{kind}{i}word{j}" for j in range(30)) for i, kind in enumerate("abcdefgh")]
    rows = [(i, t, "en", None, *(f"{n} {i}" for n in names)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", "lang string", "source string", *(f"`{n}` string" for n in names)]))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, str(tmp_path))
        assert found.columns == docs.columns and sorted(map(tuple, found.collect())) == rows
    assert corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).count() == len(rows)
