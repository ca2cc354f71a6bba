"""Enriched averages from the message stream, published per trigger.

Parsed messages join silver bio on the athlete id text and height and
weight are averaged per (sport, medal, sex, country_noc) over all
messages so far. The stream keeps message counts per (athlete, sport,
medal); they join the bio side, reduced per (id, sex, country code) to sums
and counts, at every trigger. After every trigger the complete result
is sent as JSON messages to the result topic and appended, with the
batch id and time, to the enriched averages table: a history of
snapshots. A batch whose table folder is already committed is skipped,
so a replayed batch is not written again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.messages import to_message_frame
from podium.functions.parsing import as_double
from podium.session import run_dir, shared_dir
from podium.sources.sinks import Sink, parquet_sink
from podium.sources.tables import is_complete
from podium.streaming.runner import run_foreach, table_messages

KEYS = ("sport", "medal", "sex", "country_noc")


def reduced_bio(bio: DataFrame) -> DataFrame:
    """Bio sums and read counts of height and weight per (id, sex, country code)."""
    h, w = as_double(F.col("height")), as_double(F.col("weight"))
    return bio.groupBy(F.col("athlete_id").alias("_bio_id"), "sex", "country_noc").agg(
        F.sum(h).alias("_h_sum"), F.count(h).alias("_h_read"), F.sum(w).alias("_w_sum"), F.count(w).alias("_w_read")
    )


def message_counts(messages: DataFrame) -> DataFrame:
    """Streaming count of messages per (athlete, sport, medal), no watermark: all that the averages need of them."""
    from podium.streaming.messages import parsed_stream

    parsed = parsed_stream(messages).where(F.col("athlete_id").isNotNull())
    return parsed.groupBy(F.col("athlete_id").cast("string").alias("_id"), "sport", "medal").agg(F.count(F.lit(1)).alias("_messages"))


def enriched_averages(counts: DataFrame, dims: DataFrame) -> DataFrame:
    """The averages over all pairs of a message and a bio row.

    ``counts`` is a result of :func:`message_counts`, ``dims`` is
    :func:`reduced_bio` of the silver bio. A much-reported athlete is a few
    rows on either side.
    """
    joined = counts.join(dims, F.col("_id") == F.col("_bio_id"))
    totals = [F.sum(F.col("_messages") * F.col(c)).alias(c) for c in ("_h_sum", "_h_read", "_w_sum", "_w_read")]
    return joined.groupBy(*KEYS).agg(*totals).select(
        *KEYS,
        F.try_divide(F.col("_h_sum"), F.col("_h_read")).alias("avg_height"),
        F.try_divide(F.col("_w_sum"), F.col("_w_read")).alias("avg_weight"),
    )


def publish_snapshots(messages: DataFrame, bio: DataFrame, table_path: str, topic: Callable[[int], Sink], checkpoint: str) -> None:
    """Run the enriched averages, sending and appending the full result after each trigger.

    ``topic`` gives the sink of a batch. If a stop falls between the two
    writes, the batch is sent again: a sink that replaces its batch repeats
    nothing, a broker topic then holds the batch twice.
    """
    spark = messages.sparkSession
    shared_dir(spark)
    # The static side is computed once, not again on every trigger.
    dims = reduced_bio(bio).checkpoint()

    def write(counts: DataFrame, batch_id: int) -> None:
        target = f"{table_path}/batch={batch_id}"
        if is_complete(spark, target):
            return
        stamped = enriched_averages(counts, dims).withColumn("timestamp", F.current_timestamp()).persist()
        try:
            topic(batch_id).write(to_message_frame(stamped))
            stamped.write.mode("overwrite").parquet(target)
        finally:
            stamped.unpersist()

    run_foreach(message_counts(messages), write, checkpoint, mode="complete")


def _run(spark: SparkSession, root: str, name: str) -> tuple[str, str]:
    from podium.functions.text import silver
    from podium.plans.tables import bronze_bio

    base = run_dir(spark, name)
    publish_snapshots(
        table_messages(spark, root), silver(bronze_bio(spark, root)), f"{base}/table",
        lambda batch: parquet_sink(f"{base}/topic/batch={batch}", "overwrite"), f"{base}/checkpoint",
    )
    return f"{base}/table", f"{base}/topic"


def stream_enriched_avg_stats(spark: SparkSession, root: str) -> DataFrame:
    """The latest enriched averages snapshot of the message stream."""
    table, _ = _run(spark, root, "enriched-avg")
    history = spark.read.parquet(table)
    last = history.agg(F.max("batch").alias("batch"))
    return history.join(last, "batch").select(*KEYS, "avg_height", "avg_weight", "timestamp")


def enriched_snapshot_history(spark: SparkSession, root: str) -> DataFrame:
    """Every snapshot the stream appended, with its batch id and time."""
    table, _ = _run(spark, root, "enriched-history")
    return spark.read.parquet(table).select(F.col("batch").alias("snapshot"), *KEYS, "avg_height", "avg_weight", "timestamp")


def stream_enriched_avg_to_topic(spark: SparkSession, root: str) -> DataFrame:
    """The JSON messages the stream sent to the result topic."""
    _, topic = _run(spark, root, "enriched-topic")
    return spark.read.parquet(topic).drop("batch")
