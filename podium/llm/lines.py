"""Dropping lines that many documents share, such as licence notes and page furniture.

Lines are compared by a key (white space stripped at both ends, A-Z
lower-cased). Only key hashes are shuffled; the texts move once, to be put
together again without the dropped lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.common import SPACE_CHARS, lower_ascii, row_key, set_aside, staged

#: Lines that hold one of so many of all rows or more are joined without a shuffle.
FREQUENT = 1000


def drop_common_lines(docs: DataFrame, min_docs: int = 5, min_chars: int = 40) -> DataFrame:
    """Drop each line whose key occurs in ``min_docs`` documents or more, except in the last of them.

    ``docs`` has doc_id and text. Keys shorter than ``min_chars`` characters are
    left alone. The document with the largest doc_id among those that hold a key
    keeps all its lines with that key. Adds ``n_lines`` (before), ``n_dropped``
    and ``kept_text``. A NULL or empty text is one empty line. Repeated rows
    count as one document and are cut alike; a NULL doc_id sorts first.
    """
    rows, restore = set_aside(docs, ["doc_id", "text"])
    lines = F.split(F.coalesce("text", F.lit("")), "\n", -1)
    keys = rows.select(row_key().alias("doc"), F.posexplode(lines).alias("pos", "line")).select(
        "doc", "pos", lower_ascii(F.btrim("line", F.lit(SPACE_CHARS))).alias("key")
    )
    # Two hashes with different seeds tell keys apart at any corpus size.
    hashed = staged(
        keys.where(F.length("key") >= min_chars).select("doc", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")), "lines"
    )
    holders = hashed.groupBy("h1", "h2", "doc").agg(F.lit(1).alias("one")).groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("n"), F.max("doc").alias("keeper"))
    common = holders.where(F.col("n") >= min_docs)
    # A line found in so many documents is one of FREQUENT at most, so these are sent to all tasks and their rows stay where they are.
    often = F.col("n") * FREQUENT >= hashed.count()
    frequent, others = F.broadcast(common.where(often).drop("n")), common.where(~often).drop("n")
    rest = hashed.join(frequent, ["h1", "h2"], "left_anti").join(others, ["h1", "h2"])
    dropped = (
        hashed.join(frequent, ["h1", "h2"]).unionByName(rest).where(F.col("doc") != F.col("keeper"))
        .groupBy(F.col("doc").alias("_doc")).agg(F.collect_set("pos").alias("gone"))
    )
    cut = rows.join(dropped, row_key() == F.col("_doc"), "left")
    n_lines = F.size(lines)
    # The places kept are a set difference, linear in the lines even when a long text loses most of them.
    places = F.array_except(F.sequence(F.lit(0), n_lines - 1), F.col("gone"))
    kept = F.array_join(F.transform(places, lambda i: F.get(F.col("lines"), i)), "\n")
    cut = cut.withColumn("lines", F.when(F.col("gone").isNotNull(), lines)).withColumn("n_lines", n_lines.cast("long"))
    cut = cut.withColumn("n_dropped", F.coalesce(F.size("gone"), F.lit(0)).cast("long"))
    cut = cut.withColumn("kept_text", F.when(F.col("gone").isNull(), F.coalesce("text", F.lit(""))).otherwise(kept))
    return restore(cut, ["n_lines", "n_dropped", "kept_text"])
