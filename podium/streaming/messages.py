"""Streaming jobs over the result topic.

Each job is a function of a message stream (columns topic, partition,
offset, kafka_ts, key, value) and the folders it writes. Runs use
checkpoints, so a stopped job resumes where it left off; sinks are the
exactly-once file sink, or foreachBatch writes that replace a batch's
own folder so a replayed batch is written once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.messages import event_time, parse_result_messages
from podium.functions.parsing import medal, seconds_between, whole_seconds_between
from podium.session import run_dir
from podium.sources.tables import read_zone
from podium.streaming.runner import (
    append_files,
    batch_writer,
    read_batches,
    run_foreach,
    snapshot_writer,
    table_messages,
)
from podium.streaming.windows import count_windows, read_windows

MESSAGE_KEEP = ("topic", "partition", "offset", "kafka_ts", "key", "value")


def parsed_stream(messages: DataFrame) -> DataFrame:
    """Messages with parsed body fields and event time ``et``."""
    parsed = parse_result_messages(messages, keep=MESSAGE_KEEP)
    return parsed.withColumn("et", event_time(F.col("timestamp"), F.col("timestamp_millis"))).drop("timestamp_millis")


def invalid_reason(value, athlete_id):
    """'not_json' for a body that is not one JSON object, 'bad_athlete_id' for no usable id."""
    from podium.functions.messages import is_json_object

    return F.when(~F.coalesce(is_json_object(value), F.lit(False)), "not_json").when(athlete_id.isNull(), "bad_athlete_id")


# ---------------------------------------------------------------- jobs

def archive_messages(messages: DataFrame, path: str, checkpoint: str) -> None:
    """Append every message, unparsed, to a bronze message table."""
    append_files(messages.select(*MESSAGE_KEEP), path, checkpoint)


def quarantine_invalid(messages: DataFrame, valid_path: str, invalid_path: str, checkpoint: str) -> None:
    """Split the stream: invalid messages with a reason to quarantine, valid ones on, unchanged."""
    parsed = parsed_stream(messages).withColumn("reason", invalid_reason(F.col("value"), F.col("athlete_id")))
    valid_out, invalid_out = batch_writer(valid_path), batch_writer(invalid_path)

    def write(df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            valid_out(df.where(F.col("reason").isNull()).select(*MESSAGE_KEEP), batch_id)
            invalid_out(df.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "kafka_ts", "value", "reason"), batch_id)
        finally:
            df.unpersist()

    run_foreach(parsed, write, checkpoint)


def distinct_results(messages: DataFrame, path: str, checkpoint: str) -> None:
    """Each distinct parsed (athlete_id, sport, medal, timestamp) once, across batches and restarts."""
    parsed = parsed_stream(messages).select("athlete_id", "sport", "medal", "timestamp")
    append_files(parsed.dropDuplicates(["athlete_id", "sport", "medal", "timestamp"]), path, checkpoint)


def enrich_messages(messages: DataFrame, bio: DataFrame, path: str, checkpoint: str) -> None:
    """Each parsed message joined with its athlete's silver bio rows (stream-static join)."""
    from podium.session import shared_dir

    shared_dir(messages.sparkSession)
    parsed = parsed_stream(messages).where(F.col("athlete_id").isNotNull())
    # The static side is computed once, not again on every trigger.
    dims = bio.select(F.col("athlete_id").alias("_bio_id"), "sex", "country_noc", "height", "weight").checkpoint()
    joined = parsed.join(dims, F.col("athlete_id").cast("string") == F.col("_bio_id"))
    out = joined.select("topic", "partition", "offset", "athlete_id", "sport", "medal", "timestamp", "sex", "country_noc", "height", "weight")
    append_files(out, path, checkpoint)


def late_messages(messages: DataFrame, path: str, checkpoint: str, max_lag_seconds: int = 3600) -> None:
    """Append messages whose event time lags broker time by more than ``max_lag_seconds``."""
    parsed = parsed_stream(messages)
    lag = whole_seconds_between(F.col("kafka_ts"), F.col("et"))
    late = parsed.where(F.col("et").isNotNull() & (seconds_between(F.col("kafka_ts"), F.col("et")) > max_lag_seconds))
    out = late.select("topic", "partition", "offset", "kafka_ts", F.col("et").alias("event_ts"), "athlete_id", "sport", "medal", lag.alias("lag_seconds"))
    append_files(out, path, checkpoint)


def medal_totals(messages: DataFrame, path: str, checkpoint: str) -> None:
    """Running medal totals per sport, redeliveries (equal key and value) counted once."""
    once = messages.dropDuplicates(["key", "value"])
    parsed = parsed_stream(once).withColumn("m", medal(F.col("medal"))).where(F.col("m").isNotNull())
    totals = parsed.groupBy("sport").agg(*[F.count_if(F.col("m") == m).alias(m) for m in ("gold", "silver", "bronze")])
    out = totals.withColumn("total", F.col("gold") + F.col("silver") + F.col("bronze"))
    run_foreach(out, snapshot_writer(path), checkpoint, mode="complete")


def partition_progress(messages: DataFrame, path: str, checkpoint: str) -> None:
    """Per topic partition: messages, offset and broker-time range, unparsed count, largest lag."""
    parsed = parsed_stream(messages)
    lag = whole_seconds_between(F.col("kafka_ts"), F.col("et"))
    per = parsed.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("kafka_ts").alias("first_kafka_ts"), F.max("kafka_ts").alias("last_kafka_ts"),
        F.count_if(F.col("et").isNull()).alias("unparsed"),
        F.max(lag).alias("max_lag_seconds"),
    )
    run_foreach(per, snapshot_writer(path), checkpoint, mode="complete")


def event_lag_quantiles(messages: DataFrame, path: str, checkpoint: str, accuracy: int = 10_000) -> None:
    """Per broker-time hour: message count, approximate median and 99th percentile of lag, exact max."""
    parsed = parsed_stream(messages).where(F.col("et").isNotNull())
    lag = seconds_between(F.col("kafka_ts"), F.col("et"))
    per = parsed.groupBy(F.window("kafka_ts", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.percentile_approx(lag, [0.5, 0.99], accuracy).alias("q"),
        F.max(lag).alias("max_lag"),
    )
    out = per.select(F.col("w.start").alias("hour_start"), "messages", F.col("q")[0].alias("p50_lag"), F.col("q")[1].alias("p99_lag"), "max_lag")
    run_foreach(out, snapshot_writer(path), checkpoint, mode="complete")


def latest_results(messages: DataFrame, path: str, checkpoint: str) -> None:
    """Each athlete's message of the latest event time, then broker time, topic, partition and offset.

    A maximum over all messages: their order and their split into batches
    do not matter. State holds one message for each athlete.
    """
    parsed = parsed_stream(messages).where("athlete_id is not null and et is not null")
    order = F.struct(F.col("et").alias("event_time"), "kafka_ts", "topic", "partition", "offset", "sport", "medal")
    latest = parsed.groupBy("athlete_id").agg(F.max(order).alias("m"))
    out = latest.select("athlete_id", *(f"m.{c}" for c in ("event_time", "sport", "medal", "kafka_ts", "topic", "partition", "offset")))
    run_foreach(out, snapshot_writer(path), checkpoint, mode="complete")


# ------------------------------------------------ runs over the message table

def _run(spark: SparkSession, name: str) -> tuple[str, str]:
    base = run_dir(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def stream_messages_to_bronze(spark: SparkSession, root: str) -> DataFrame:
    """The topic archived into a bronze message table, every message once."""
    out, ck = _run(spark, "messages-bronze")
    archive_messages(table_messages(spark, root), out, ck)
    return read_zone(spark, out)


def stream_restart_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """The archive job run, stopped and run again from its checkpoint: every message exactly once."""
    out, ck = _run(spark, "messages-restart")
    for _ in range(2):
        archive_messages(table_messages(spark, root), out, ck)
    return read_zone(spark, out)


def stream_invalid_messages(spark: SparkSession, root: str) -> DataFrame:
    """Quarantined messages: bodies that are no JSON object or carry no usable id."""
    base = run_dir(spark, "messages-invalid")
    quarantine_invalid(table_messages(spark, root), f"{base}/valid", f"{base}/quarantine", f"{base}/checkpoint")
    return read_batches(spark, f"{base}/quarantine", "topic string, partition int, offset bigint, kafka_ts timestamp, value string, reason string")


def stream_distinct_results(spark: SparkSession, root: str) -> DataFrame:
    """Distinct parsed results, redeliveries counted once."""
    out, ck = _run(spark, "messages-distinct")
    distinct_results(table_messages(spark, root), out, ck)
    return read_zone(spark, out)


def stream_enrich_messages(spark: SparkSession, root: str) -> DataFrame:
    """Parsed messages enriched with silver bio attributes."""
    from podium.functions.text import silver
    from podium.plans.tables import bronze_bio

    out, ck = _run(spark, "messages-enriched")
    enrich_messages(table_messages(spark, root), silver(bronze_bio(spark, root)), out, ck)
    return read_zone(spark, out)


def stream_windowed_medal_counts(spark: SparkSession, root: str) -> DataFrame:
    """Hourly event-time medal message counts with two hours of lateness admitted."""
    out, ck = _run(spark, "messages-windows")
    count_windows(parsed_stream(table_messages(spark, root)), out, ck)
    return read_windows(spark, out)


def stream_late_messages(spark: SparkSession, root: str) -> DataFrame:
    """Messages more than an hour late, quarantined."""
    out, ck = _run(spark, "messages-late")
    late_messages(table_messages(spark, root), out, ck)
    return read_zone(spark, out)


def stream_medal_totals_by_sport(spark: SparkSession, root: str) -> DataFrame:
    """Medal totals per sport, redeliveries once."""
    out, ck = _run(spark, "messages-totals")
    medal_totals(table_messages(spark, root), out, ck)
    return read_zone(spark, out)


def stream_partition_progress(spark: SparkSession, root: str) -> DataFrame:
    """Read progress and lateness per topic partition."""
    out, ck = _run(spark, "messages-progress")
    partition_progress(table_messages(spark, root), out, ck)
    return read_zone(spark, out)


def stream_event_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Lag quantiles per broker-time hour."""
    out, ck = _run(spark, "messages-lag")
    event_lag_quantiles(table_messages(spark, root), out, ck)
    return read_zone(spark, out)


def stream_latest_result_per_athlete(spark: SparkSession, root: str) -> DataFrame:
    """Each athlete's newest result message, as a live table."""
    out, ck = _run(spark, "messages-latest")
    latest_results(table_messages(spark, root), out, ck)
    return read_zone(spark, out)
