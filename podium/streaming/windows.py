"""Counts in windows of event time, written once each window has closed.

Messages of a topic partition arrive in the order of broker time, so a window
is closed when every partition has come past its end by the lateness that is
admitted. Until then its counts are the job's state. State and closed windows
are written by batch: a batch that runs again after a stop starts from the
state before it and replaces what it wrote.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.parsing import seconds_between
from podium.streaming.runner import batch_writer, run_foreach

WINDOW = ("window_start", "window_end", "sport", "medal")


def _closing(path: str, lateness_hours: int) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer of parsed messages: closed windows, open ones and how far each partition has come."""

    def write(df: DataFrame, batch_id: int) -> None:
        spark, hour = df.sparkSession, F.window("et", "1 hour")
        admitted = F.col("et").isNotNull() & (seconds_between(F.col("kafka_ts"), F.col("et")) <= lateness_hours * 3600)
        # One pass over the messages leaves a row for each partition, window, sport and medal.
        sums = df.groupBy("topic", "partition", F.when(admitted, hour).alias("w"), F.when(admitted, F.col("sport")).alias("sport"), F.when(admitted, F.col("medal")).alias("medal"))
        batch_writer(f"{path}/batches")(sums.agg(F.count(F.lit(1)).alias("messages"), F.max("kafka_ts").alias("seen")), batch_id)
        found = spark.read.parquet(f"{path}/batches/batch={batch_id}")
        counts = found.where("w is not null").select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "sport", "medal", "messages")
        seen = found.select("topic", "partition", "seen")
        if batch_id:
            counts = counts.unionByName(spark.read.parquet(f"{path}/open/batch={batch_id - 1}"))
            seen = seen.unionByName(spark.read.parquet(f"{path}/progress/batch={batch_id - 1}"))
        batch_writer(f"{path}/progress")(seen.groupBy("topic", "partition").agg(F.max("seen").alias("seen")), batch_id)
        reached = spark.read.parquet(f"{path}/progress/batch={batch_id}").agg(F.min("seen").alias("reached"))
        counts = counts.groupBy(*WINDOW).agg(F.sum("messages").alias("messages")).join(F.broadcast(reached))
        closed = F.col("reached") > F.col("window_end") + F.expr(f"interval {lateness_hours} hours")
        for name, some in (("closed", closed), ("open", ~F.coalesce(closed, F.lit(False)))):
            batch_writer(f"{path}/{name}")(counts.where(some).drop("reached"), batch_id)

    return write


def count_windows(parsed: DataFrame, path: str, checkpoint: str, lateness_hours: int = 2) -> None:
    """Messages by hour of event time, sport and medal; those more than ``lateness_hours`` late are left out.

    ``parsed`` is a stream of topic, partition, kafka_ts, et (event time),
    sport and medal. Closed windows are appended to ``path/closed``; the state
    in ``path/open`` holds the others only.
    """
    run_foreach(parsed.select("topic", "partition", "kafka_ts", "et", "sport", "medal"), _closing(path, lateness_hours), checkpoint)


def read_windows(spark: SparkSession, path: str) -> DataFrame:
    """All windows: the closed ones, and those still open after the last batch."""
    last = spark.read.parquet(f"{path}/progress").agg(F.max("batch").alias("last")).first()["last"]
    return spark.read.parquet(f"{path}/closed").drop("batch").unionByName(spark.read.parquet(f"{path}/open/batch={last}"))
