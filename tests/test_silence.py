"""Alerts on silent athletes. All messages are made up."""

import random

from pyspark.sql import functions as F

from podium.session import run_dir
from podium.sources.tables import read_zone
from podium.streaming.runner import file_messages
from podium.streaming.silence import watch_silence

HOUR = 3_600_000_000


def brute(events, hours):
    """Silences in (athlete, micros) pairs, by looking at all later messages of each."""
    end, found = max(at for _, at in events), set()
    for athlete, at in events:
        same = [t for a, t in events if a == athlete]
        if athlete and not any(at < t <= at + hours * HOUR for t in same) and at + hours * HOUR < end:
            found.add((athlete, at, at + hours * HOUR, sum(t <= at for t in same)))
    return found


def test_silences_are_raised_once_in_any_order(spark):
    rng = random.Random(2)
    base = run_dir(spark, "test-silence")
    events = [(rng.choice([None, 1, 1, 2, 3, 4]), rng.randint(0, 90) * HOUR) for _ in range(70)]
    events += [(5, 0), (5, 10 * HOUR), (5, 20 * HOUR), (8, 0), (8, 10 * HOUR), (6, 0), (6, 10 * HOUR + 1), (7, 0), (7, 0)]  # just in time, just too late, twice at once
    rng.shuffle(events)

    def table(name):
        rows = read_zone(spark, f"{base}/silences") if name == "silences" else spark.read.parquet(f"{base}/alerts")
        micros = [F.unix_micros(c) for c in ("silent_since", "alert_at")]
        return [tuple(r) for r in rows.select("athlete_id", *micros, "messages").collect()]

    for part in range(3):  # the stream stops after each part and starts again
        rows = [("t", 0, i, at, None, "broken" if a is None else f'{{"athlete_id": {a}}}') for i, (a, at) in enumerate(events) if i % 3 == part]
        frame = spark.createDataFrame(rows, "topic string, partition int, offset long, kafka_ts long, key string, value string")
        frame.withColumn("kafka_ts", F.timestamp_micros("kafka_ts")).repartition(2).write.parquet(f"{base}/source/part{part}")
        watch_silence(file_messages(spark, f"{base}/source/*", max_files_per_trigger=1), base, f"{base}/checkpoint", hours=10)
        found = table("silences")
        assert len(found) == len(set(found))
        assert set(found) == brute([e for i, e in enumerate(events) if i % 3 <= part], 10)
    alerts = [a[:2] for a in table("alerts")]
    assert len(alerts) == len(set(alerts))
    assert {s[:2] for s in found} <= set(alerts)
