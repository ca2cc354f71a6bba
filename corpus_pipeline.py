"""A training corpus from raw documents: screened, de-duplicated, mixed and written as token files.

Each stage takes the documents that the one before it kept. ``run`` writes
every stage's result to the shared checkpoint folder and reads it again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm import decontaminate, language, mix, near, tokens
from podium.llm.common import set_aside, staged
from podium.sources.tables import read_table

#: Words that a document must share with a benchmark item, in a row, to be dropped. Shorter items, such as
#: one-word answers and common phrases, also stand in documents that have nothing to do with the benchmark.
PASSAGE_WORDS = 8


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents written in a language, known or not; only texts that are NULL or have no letter go."""
    rows, restore = set_aside(docs, ["doc_id", "text", "lang"])
    found = language.identify(rows, language.train(rows), into="_language")
    return restore(found.where("_language.lang is null or _language.lang != 'und'"), [])


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one of repeated rows."""
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("_id")
    rows, restore = set_aside(docs, ["doc_id", "text"])
    kept = near.link_near_duplicates(rows).where("kept").select(key).distinct()
    rows = rows.select("*", key, F.xxhash64("text").alias("_text")).join(kept, "_id", "left_semi")
    return restore(rows.dropDuplicates(["_id", "_text"]), [])


def benchmark_passages(spark: SparkSession, docs: DataFrame, root: str, least: int = PASSAGE_WORDS) -> DataFrame:
    """Keep documents that hold no passage of a benchmark item: 10 words in a row, or a whole item of ``least`` to 9."""
    rows, restore = set_aside(docs, ["doc_id", "text"])
    items = decontaminate.passages_only(read_table(spark, root, "benchmark"), least)
    return restore(decontaminate.mark_contaminated(rows, items).where("not contaminated"), [])


def source_mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat documents so that the sources reach their shares of the mix, weighing 1, 2, 3 in turn."""
    rows, restore = set_aside(docs, ["doc_id", "text", "source"])
    return restore(mix.repeated(mix.mix_sources(rows, mix.cycled_weights(rows))), [])


def token_files(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write the documents as token files and give place, length and checksum of each, as read back."""
    return tokens.digest(tokens.token_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


STAGES = [
    ("language", known_language),
    ("near duplicates", near_duplicates),
    ("benchmark passages", benchmark_passages),
    ("source mix", source_mix),
    ("token files", token_files),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table of the folder ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
