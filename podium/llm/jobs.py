"""Corpus jobs over the ``documents`` and ``benchmark`` tables of a folder, each with a digest of its result per document."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm import credentials, decontaminate, language, lines, mix, near, overlap, passages, personal, search, spans, tokens
from podium.sources.tables import read_table


def mix_of_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix takes whose sources weigh 1, 2, 3 in turn, each repeated three times at most."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "source")
    mixed = mix.mix_sources(docs, mix.cycled_weights(docs))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies", "part")


def common_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the lines lost because at least five documents share them, and a digest of the text left."""
    cut = lines.drop_common_lines(read_table(spark, root, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept_text"), 256).alias("kept_sha256"))


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the words that lie in passages of benchmark items, and a digest of those items' ids."""
    docs, items = read_table(spark, root, "documents").select("doc_id", "text"), read_table(spark, root, "benchmark")
    found = decontaminate.mark_contaminated(docs, items)
    digest = F.sha2(F.array_join("item_ids", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), digest.alias("items_sha256"), "contaminated")


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, as read back from Huffman-coded token files.

    The tokenizer is ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return tokens.digest(tokens.token_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what fixed patterns find, and all spans."""
    found = personal.find_personal_data(read_table(spark, root, "documents").select("doc_id", "text"))
    counts = [spans.count_of(F.col("personal"), kind).alias(f"n_{kind}") for kind in personal.KINDS]
    return found.select("doc_id", *counts, *_digest("personal"))


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts and a digest of what fixed patterns find, and all spans."""
    found = credentials.find_secrets(read_table(spark, root, "documents").select("doc_id", "text"))
    counts = [spans.count_of(F.col("secrets"), kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, *_digest("secrets"))


def _digest(column: str) -> list[Column]:
    base = F.sha2(spans.as_text(spans.base_only(F.col(column))), 256)
    return [base.alias("base_sha256"), spans.as_text(F.col(column)).alias("spans")]


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the labelled documents outside the held-out quarter."""
    docs = read_table(spark, root, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    found = language.identify(docs.select("doc_id", "held_out", "text"), language.train(docs.where("not held_out")))
    return found.select("doc_id", "held_out", F.col("language.lang").alias("lang_pred"), "language.score", F.size("language.spans").alias("n_spans"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles or more, and the document that stays of each."""
    return near.link_near_duplicates(read_table(spark, root, "documents").select("doc_id", "text"), size=4)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the words lost because they lie in 20 consecutive words that occurred before, and a digest of the rest."""
    found = passages.drop_repeated_passages(read_table(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def best_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that rank highest for the text of each benchmark item."""
    return search.rank_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def overlapping_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by having 85 % of their four-word shingles in common."""
    return overlap.link_overlapping(read_table(spark, root, "documents"), size=4, percent=85)
