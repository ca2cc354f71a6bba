"""Message jobs: result rows to JSON messages, message bodies back to rows.

Sinks default to Parquet folders under the shared folder, standing in
for the topic and the database; pass :class:`~podium.sources.sinks.Sink`
values for Kafka and JDBC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.messages import decode_rows, parse_result_messages, to_message_frame
from podium.operators.gold import average_by
from podium.plans.lake import silver_tables
from podium.plans.tables import BIO_DB_SCHEMA, bio_db, bronze_results, messages
from podium.session import run_dir
from podium.sources.sinks import Sink, fan_out, parquet_sink


def _sinks(spark: SparkSession, name: str) -> tuple[Sink, Sink]:
    base = run_dir(spark, name)
    return parquet_sink(f"{base}/topic"), parquet_sink(f"{base}/table")


def encode_results_messages(spark: SparkSession, root: str, topic: Sink | None = None) -> DataFrame:
    """Every bronze result row as one message: NULL key, JSON of its non-NULL columns."""
    topic = topic or _sinks(spark, "results-topic")[0]
    frame = to_message_frame(bronze_results(spark, root))
    topic.write(frame)
    return _read_back(spark, topic, frame)


def _read_back(spark: SparkSession, sink: Sink, fallback: DataFrame) -> DataFrame:
    if sink.format == "parquet":
        return spark.read.parquet(sink.options["path"])
    return fallback


def parse_result_messages_table(spark: SparkSession, root: str) -> DataFrame:
    """Each result message with its body parsed by the declared schema."""
    parsed = parse_result_messages(messages(spark, root))
    return parsed.drop("timestamp_millis")


def replicate(source: DataFrame, topic: Sink, table: Sink, stage: str | None = None) -> None:
    """Send every source row as a JSON message, then append the rows to a table.

    A database source (a range-partitioned JDBC read) needs a new shared
    folder as ``stage``, so that it is read once. The topic is written before the table and a failure of either
    fails the job. Reruns append and send again.
    """
    fan_out(source, [(topic, to_message_frame), (table, lambda df: df)], stage)


def replicate_bio_db(spark: SparkSession, root: str) -> DataFrame:
    """The database athlete table copied to the result topic and a second table."""
    topic, table = _sinks(spark, "replicate")
    replicate(bio_db(spark, root), topic, table)
    return spark.read.parquet(topic.options["path"])


def consume_bio_messages(spark: SparkSession, root: str) -> DataFrame:
    """Athlete messages read back into typed rows of the athlete table, appended to a table."""
    topic, table = _sinks(spark, "consume")
    topic.write(to_message_frame(bio_db(spark, root)))
    restored = decode_rows(spark.read.parquet(topic.options["path"]), BIO_DB_SCHEMA)
    table.write(restored)
    return spark.read.parquet(table.options["path"])


def gold_messages(gold: DataFrame) -> DataFrame:
    """Gold rows as messages; NULL averages are left out of the body."""
    return to_message_frame(gold.select("sport", "medal", "sex", "country_noc", "avg_height", "avg_weight", "timestamp"))


def publish_gold_avg_stats(spark: SparkSession, root: str) -> DataFrame:
    """Gold averages sent as JSON messages, then appended to the enriched averages table."""
    results, bio = silver_tables(spark, root)
    topic, table = _sinks(spark, "publish")
    fan_out(average_by(results, bio), [(topic, gold_messages), (table, lambda df: df)], run_dir(spark, "gold-rows"))
    return spark.read.parquet(topic.options["path"])


def approx_top_message_athletes(spark: SparkSession, root: str, k: int = 20, min_share: float = 0.001) -> DataFrame:
    """Athletes with most result messages, up to ``k``, with their share of messages.

    Counts are exact (a partial + final aggregate, so a hot athlete is
    combined map-side), which satisfies any additive error bound. Athletes
    below ``min_share`` of all messages are never reported.
    """
    ids = parse_result_messages(messages(spark, root), keep=()).select("athlete_id").where(F.col("athlete_id").isNotNull())
    counts = ids.groupBy("athlete_id").agg(F.count(F.lit(1)).alias("est_messages"))
    # Both uses of the counts share one shuffle, so the bodies are read once.
    total = counts.agg(F.sum("est_messages").alias("n")).withColumn("_k", F.lit(1))
    # The total is one row, so broadcasting it is safe at any scale.
    shared = counts.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
    top = shared.where(F.col("est_messages") >= F.lit(min_share) * F.col("n")).orderBy(F.desc("est_messages"), "athlete_id").limit(k)
    return top.select("athlete_id", "est_messages", (F.col("est_messages") / F.col("n")).alias("share"))
