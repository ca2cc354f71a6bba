"""Alerts on athletes whose result messages stop, by the time the broker stored them.

Spark's session windows keep one row of state for each stretch of messages
without a long gap, however many messages it holds. A stretch whose gap has
passed before the newest message of the whole topic is a silence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.functions.messages import parse_result_messages
from podium.session import run_dir
from podium.sources.tables import read_zone, write_zone
from podium.streaming.runner import batch_writer, run_foreach, table_messages

HOURS = 72


def active_stretches(messages: DataFrame, hours: int = HOURS) -> DataFrame:
    """Per athlete, the stretches of messages at most ``hours`` apart: last message and number of messages.

    Messages without a usable athlete id form stretches of the id NULL, as
    they too show how far the topic has come. A message exactly ``hours``
    later still belongs to the stretch, as session windows that touch merge.
    """
    parsed = parse_result_messages(messages, keep=("kafka_ts",))
    counted = parsed.groupBy("athlete_id", F.session_window("kafka_ts", f"{hours} hours").alias("s"))
    last = (F.col("s.end") - F.make_dt_interval(hours=F.lit(hours))).alias("last")
    return counted.agg(F.count(F.lit(1)).alias("messages")).select("athlete_id", last, "messages")


def silences(stretches: DataFrame, hours: int = HOURS) -> DataFrame:
    """The silences that are due: when each began, when it was due, and the athlete's messages until then."""
    end = stretches.agg(F.max("last").alias("_end"))  # one row
    until = Window.partitionBy("athlete_id").orderBy("last")  # an athlete has at most one stretch in ``hours``
    alert_at = F.col("last") + F.make_dt_interval(hours=F.lit(hours))
    known = stretches.where("athlete_id is not null").select(
        "athlete_id", F.col("last").alias("silent_since"), alert_at.alias("alert_at"), F.sum("messages").over(until).alias("messages")
    )
    return known.join(F.broadcast(end), F.col("alert_at") < F.col("_end")).drop("_end")


def watch_silence(messages: DataFrame, path: str, checkpoint: str, hours: int = HOURS) -> None:
    """Bring the silences in ``path/silences`` up to date with the messages available, and raise new ones in ``path/alerts``.

    A batch puts the silences that no batch before it raised in a folder of
    its own under ``alerts``, and replaces that folder if it runs again: each
    is raised once, as soon as it is due. Partitions may be read in any order.
    If messages turn up that fill a silence already raised, it leaves the
    table ``silences``, which always equals a run over all messages at once.
    """
    raise_alerts = batch_writer(f"{path}/alerts")

    def write(stretches: DataFrame, batch_id: int) -> None:
        spark = stretches.sparkSession
        # Written first: each use of the batch itself would run the stream's aggregate again.
        write_zone(stretches, f"{path}/stretches")
        write_zone(silences(read_zone(spark, f"{path}/stretches"), hours), f"{path}/silences")
        due = read_zone(spark, f"{path}/silences")
        if batch_id:
            raised = spark.read.parquet(f"{path}/alerts").where(F.col("batch") < batch_id)
            due = due.join(raised, ["athlete_id", "silent_since"], "left_anti")
        raise_alerts(due, batch_id)

    run_foreach(active_stretches(messages, hours), write, checkpoint, "complete")


def stream_silent_athletes(spark: SparkSession, root: str) -> DataFrame:
    """Each silence of more than three days in an athlete's result messages."""
    base = run_dir(spark, "silences")
    watch_silence(table_messages(spark, root), base, f"{base}/checkpoint")
    return read_zone(spark, f"{base}/silences")
