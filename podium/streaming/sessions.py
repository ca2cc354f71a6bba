"""Per-athlete activity sessions from the message stream, by event time.

Redelivered messages are dropped, then Spark's session windows group what is
left. No message is too late to count: the result does not depend on how the
input is cut into batches. The price is state for every session and message
seen; a watermark on the parsed stream bounds it where late messages may go.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.session import run_dir
from podium.sources.tables import read_zone
from podium.streaming.runner import run_foreach, snapshot_writer, table_messages

#: A message just 30 minutes after the last still belongs to its session, so the window is a microsecond longer.
GAP = "1800000001 microseconds"


def athlete_sessions(messages: DataFrame) -> DataFrame:
    """Sessions of each athlete's messages: start, end (30 minutes after the last message), messages and distinct sports."""
    from podium.streaming.messages import parsed_stream

    parsed = parsed_stream(messages).where("athlete_id is not null and et is not null").dropDuplicates(["topic", "key", "value"])
    counted = parsed.groupBy("athlete_id", F.session_window("et", GAP).alias("session")).agg(
        F.count(F.lit(1)).alias("messages"), F.size(F.collect_set("sport")).cast("long").alias("sports")
    )
    end = (F.col("session.end") - F.expr("interval 1 microsecond")).alias("session_end")
    return counted.select("athlete_id", F.col("session.start").alias("session_start"), end, "messages", "sports")


def run_sessions(messages: DataFrame, path: str, checkpoint: str) -> None:
    """Bring the session table at ``path`` up to date with the messages available."""
    run_foreach(athlete_sessions(messages), snapshot_writer(path), checkpoint, "complete")


def stream_athlete_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Activity sessions per athlete, 30 minutes of silence apart, by event time."""
    base = run_dir(spark, "sessions")
    run_sessions(table_messages(spark, root), f"{base}/sessions", f"{base}/checkpoint")
    return read_zone(spark, f"{base}/sessions")
