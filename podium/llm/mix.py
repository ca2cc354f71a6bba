"""Mixing sources to target weights.

Every source gets a share of the mix by its weight, but is repeated at most
``max_epochs`` times; what a capped source cannot give is shared out again by
weight until no source is above its cap. A source then gives whole
repetitions of all its documents and, for the rest of its target, the
documents that come first in a seeded order; the document at the cut gives
its first words only, so the target is met to the word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.common import SPACES, set_aside, staged

#: Bits of the seeded draw that choose a bucket: the cut is found from bucket sums, then inside one bucket.
BUCKET_BITS = 14
#: Parts that the documents of a source are dealt out in.
SPREAD = 64


def word_count(text):
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACES}]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: DataFrame, max_epochs: float) -> DataFrame:
    """Columns source, source_size and target, one row per source, by capped water-filling.

    ``sizes`` has source and source_size, ``weights`` source and weight. The
    targets sum to all sizes. A source without a positive weight gets 0. The
    sources meet in one task: they are the rows of the mix's weight table.
    """
    w = weights.select(F.col("source").alias("_s"), F.col("weight").cast("double").alias("weight")).where("weight > 0")
    caps = sizes.join(w, F.col("source").eqNullSafe(F.col("_s")), "left").drop("_s").withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
    order = Window.orderBy(F.col("cap") / F.col("weight"), "source")
    weighed = caps.where("weight is not null")
    total = caps.agg(F.sum("source_size").alias("total"))
    # Sources fill up in the order of cap over weight; the level is what the weights share once the full ones are out.
    level = weighed.crossJoin(F.broadcast(total)).withColumn(
        "level",
        (F.col("total") - F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        / F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing)),
    )
    water = level.agg(F.max(F.when(F.col("level") * F.col("weight") < F.col("cap"), F.col("level"))).alias("water"))
    share = F.when(F.col("weight").isNull(), 0.0).otherwise(F.least("cap", F.coalesce(F.col("water") * F.col("weight"), F.col("cap"))))
    return caps.crossJoin(F.broadcast(water)).select("source", "source_size", share.alias("target"))


def mix_sources(docs: DataFrame, weights: DataFrame, max_epochs: float = 3.0, seed: int = 17) -> DataFrame:
    """How often each document is taken into a mix of its sources.

    ``docs`` has doc_id, text and source; ``weights`` has source and weight.
    Adds ``size`` (words), ``source_size`` and ``target`` (of its source, in
    words), ``copies`` (whole repetitions), ``part`` (words of one more,
    partial repetition) and ``taken`` (words the mix takes). A NULL source is a
    source of its own; a NULL or empty text has size 0 and is repeated with its
    source. Repeated rows are drawn together and share a cut evenly. Equal
    input gives equal output, however it is partitioned.
    """
    rows, restore = set_aside(docs, ["doc_id", "text", "source"])
    rows = rows.withColumn("size", word_count(F.col("text"))).withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "text"))
    slim = staged(rows.select("source", "size", "draw", F.shiftright("draw", 64 - BUCKET_BITS).alias("bucket")), "mix")

    sums = slim.groupBy("source", "bucket").agg(F.sum("size").alias("size"))
    targets = source_targets(sums.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_epochs)
    # Whole words first, then whole repetitions: the rest is always less than the source.
    words = targets.withColumn("words", F.round("target").cast("long"))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("words") / F.col("source_size"))).otherwise(0)
    plan = staged(words.withColumn("whole", epochs).withColumn("rest", F.col("words") - F.col("whole") * F.col("source_size")).drop("words"), "mix-targets")

    rests = plan.select(F.col("source").alias("_s"), "rest")

    def cut_at(parts: DataFrame, by: str, base) -> DataFrame:
        """The part of each source in which its running size passes ``rest``, with the size before it."""
        before = F.sum("size").over(Window.partitionBy("source").orderBy(by).rowsBetween(Window.unboundedPreceding, -1))
        run = parts.withColumn("before", base + F.coalesce(before, F.lit(0))).join(rests, F.col("source").eqNullSafe(F.col("_s")))
        return run.where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("size"))).drop("_s")

    bucket = cut_at(sums, "bucket", F.lit(0)).select(F.col("source").alias("_s"), F.col("bucket").alias("_b"), F.col("before").alias("base"))
    inside = slim.join(bucket, F.col("source").eqNullSafe(F.col("_s")) & (F.col("bucket") == F.col("_b")))
    draws = inside.groupBy("source", "draw").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"), F.min("base").alias("base"))
    left = F.round((F.col("rest") - F.col("before")) / F.col("n")).cast("long")
    cut = cut_at(draws, "draw", F.col("base")).select(F.col("source").alias("_c"), F.col("draw").alias("cut"), left.alias("left"))
    plan = plan.join(cut, F.col("source").eqNullSafe(F.col("_c")), "left").select(F.col("source").alias("_s"), "source_size", "target", "whole", "cut", "left")

    # A source without a cut takes its whole repetitions only.
    more = F.coalesce(F.col("draw") < F.col("cut"), F.lit(False)).cast("long")
    part = F.when(F.col("draw") == F.col("cut"), F.least("left", "size")).otherwise(0)
    # Each source's plan stands once for every part of its documents, so that a large source is spread over many tasks.
    plan = plan.withColumn("_p", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    own = F.col("source").eqNullSafe(F.col("_s")) & (F.pmod("draw", F.lit(SPREAD)).cast("int") == F.col("_p"))
    taken = rows.join(plan, own).withColumn("copies", F.col("whole") + more).withColumn("part", part)
    taken = taken.withColumn("taken", F.col("copies") * F.col("size") + F.col("part"))
    return restore(taken, ["size", "source_size", "target", "copies", "part", "taken"])


def repeated(mixed: DataFrame) -> DataFrame:
    """The rows of the mix itself: each document as often as it is taken, a partial repetition cut after its last word.

    Takes the output of :func:`mix_sources` and drops the columns that it added.
    """
    times = (F.col("copies") + (F.col("part") > 0).cast("long")).cast("int")
    each = mixed.withColumn("_copy", F.explode(F.sequence(F.lit(0), times)))
    each = each.where(F.col("_copy") < times)
    start = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(f"([{SPACES}]*[^{SPACES}]+)")), 1, F.col("part").cast("int")), "")
    text = F.when(F.col("_copy") < F.col("copies"), F.col("text")).otherwise(start)
    return each.withColumn("text", text).drop("_copy", "size", "source_size", "target", "copies", "part", "taken")


def cycled_weights(docs: DataFrame) -> DataFrame:
    """Weights 1, 2, 3 in turn for the sources of ``docs`` by code point, NULL last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return docs.select("source").distinct().withColumn("weight", (place - 1) % 3 + 1)
