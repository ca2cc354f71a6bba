"""Streaming jobs: exactly-once across restarts, sessions, quarantine."""

import random
import uuid

import pytest
from pyspark.sql import functions as F

from podium.functions.messages import is_json_object
from podium.session import run_dir
from podium.sources.tables import read_zone
from podium.streaming.messages import archive_messages, distinct_results, parsed_stream, quarantine_invalid
from podium.streaming.runner import batch_writer, file_messages, read_batches, run_foreach, table_messages
from podium.streaming.sessions import run_sessions
from podium.streaming.windows import count_windows, read_windows

GAP_MICROS = 30 * 60 * 1_000_000

MESSAGE_SCHEMA = "topic string, partition int, offset long, kafka_ts timestamp, key string, value string"


def _messages(spark, n, start=0):
    rows = []
    for i in range(start, start + n):
        body = f'{{"athlete_id": {100 + i % 7}, "sport": "S{i % 3}", "medal": null, "timestamp": "2026-02-06 00:{i % 60:02d}:00"}}'
        if i % 11 == 0:
            body = "not json"  # a broken body, made up for the test
        rows.append(("t", i % 2, i, f"2026-02-06 01:{i % 60:02d}:00", None, body))
    return spark.createDataFrame(rows, "topic string, partition int, offset long, kafka_ts string, key string, value string").withColumn(
        "kafka_ts", F.to_timestamp("kafka_ts")
    )


def test_archive_is_exactly_once_across_restarts(spark):
    base = run_dir(spark, "test-archive")
    src, out, ck = f"{base}/src", f"{base}/out", f"{base}/ck"
    _messages(spark, 30).write.parquet(f"{src}/part1")
    archive_messages(file_messages(spark, src + "/*", max_files_per_trigger=1), out, ck)
    archive_messages(file_messages(spark, src + "/*", max_files_per_trigger=1), out, ck)  # restart, nothing new
    _messages(spark, 25, start=30).write.parquet(f"{src}/part2")
    archive_messages(file_messages(spark, src + "/*", max_files_per_trigger=1), out, ck)  # new files arrive
    got = spark.read.parquet(out)
    assert got.count() == 55
    assert got.select("offset").distinct().count() == 55


def test_quarantine_and_distinct_survive_a_replay(spark):
    base = run_dir(spark, "test-quarantine")
    src = f"{base}/src"
    _messages(spark, 40).write.parquet(src)
    for _ in range(2):
        quarantine_invalid(file_messages(spark, src), f"{base}/valid", f"{base}/bad", f"{base}/ck")
        distinct_results(file_messages(spark, src), f"{base}/distinct", f"{base}/ck2")
    bad = read_batches(spark, f"{base}/bad")
    valid = read_batches(spark, f"{base}/valid")
    assert bad.count() == 4 and set(r.reason for r in bad.collect()) == {"not_json"}
    assert valid.count() == 36
    assert spark.read.parquet(f"{base}/distinct").count() == _messages(spark, 40).select("value").distinct().count()


def _brute_sessions(events):
    out = []
    for athlete in sorted({a for a, _, _ in events}):
        ets = sorted((e, s) for a, e, s in events if a == athlete)
        cur = None
        for e, s in ets:
            if cur and e - cur[1] <= GAP_MICROS:
                cur[1], cur[2] = e, cur[2] + 1
                cur[3].add(s)
            else:
                if cur:
                    out.append(cur)
                cur = [e, e, 1, {s}, athlete]
        out.append(cur)
    return sorted((c[4], c[0], c[1], c[2], len(c[3] - {None})) for c in out)


def test_sessions_do_not_depend_on_the_batches(spark):
    rng = random.Random(3)
    base = run_dir(spark, "test-sessions")
    start, events, rows = 1_770_336_000_000, [], []
    for i in range(240):
        athlete, at, sport = rng.randint(1, 3), rng.randint(0, 600) * 60_000, rng.choice(["a", "b"])
        body = f'{{"athlete_id": {athlete}, "sport": "{sport}", "n": {i}, "timestamp": {start + at}}}'
        events.append((athlete, at * 1000, sport))
        rows += [("t", 0, i, "2026-02-06 02:00:00", None, body)] * (2 if i % 9 == 0 else 1)  # some are delivered twice
    rng.shuffle(rows)
    found = {}
    for parts in (1, 6):
        for part in range(parts):
            df = spark.createDataFrame(rows[part::parts], MESSAGE_SCHEMA.replace("timestamp", "string"))
            df.withColumn("kafka_ts", F.to_timestamp("kafka_ts")).coalesce(1).write.mode("append").parquet(f"{base}/{parts}/result_messages.parquet")
        run_sessions(file_messages(spark, f"{base}/{parts}/result_messages.parquet", max_files_per_trigger=1), f"{base}/out{parts}", f"{base}/ck{parts}")
        got = read_zone(spark, f"{base}/out{parts}").select(
            "athlete_id", F.unix_micros("session_start") - start * 1000, F.unix_micros("session_end") - start * 1000 - GAP_MICROS, "messages", "sports"
        )
        found[parts] = sorted(map(tuple, got.collect()))
    assert found[1] == found[6] == _brute_sessions(events)


def test_message_table_may_be_a_folder_of_part_files(spark):
    base = run_dir(spark, "test-folder")
    _messages(spark, 40).repartition(3).write.parquet(f"{base}/result_messages.parquet")
    archive_messages(table_messages(spark, base), f"{base}/out", f"{base}/ck")
    assert spark.read.parquet(f"{base}/out").count() == 40


def test_only_one_complete_object_is_a_message(spark):
    bodies = ['{"athlete_id": 7}', ' {"a": [1, {"b": 2}]} ', '{"athlete_id": 7} trailing', '{"a": 1}{"b": 2}', "{'a': 1}", '{"a": 1},{"b": 2}', "[1]", "", None]
    found = spark.createDataFrame([(b,) for b in bodies], "value string").select(F.coalesce(is_json_object(F.col("value")), F.lit(False))).collect()
    assert [r[0] for r in found] == [True, True] + [False] * 7


def test_a_stream_stopped_inside_a_batch_loses_and_repeats_nothing(spark):
    base = run_dir(spark, "test-stop")
    _messages(spark, 60).repartition(3).write.parquet(f"{base}/result_messages.parquet")
    write = batch_writer(f"{base}/out")

    def stream():
        return file_messages(spark, f"{base}/result_messages.parquet", max_files_per_trigger=1)

    def stopped(batch, number):
        write(batch, number)
        if number == 1:
            raise RuntimeError("stopped by the test")

    with pytest.raises(Exception, match="stopped by the test"):
        run_foreach(stream(), stopped, f"{base}/ck")
    run_foreach(stream(), write, f"{base}/ck")
    assert sorted(r.offset for r in read_batches(spark, f"{base}/out").collect()) == list(range(60))


def test_windows_are_written_once_they_close_and_leave_the_state(spark):
    base = run_dir(spark, "test-windows")
    src, out, ck = f"{base}/src", f"{base}/out", f"{base}/ck"
    rng, rows = random.Random(3), []
    for hour in range(12):
        for i in range(40):
            lag = rng.choice([0, 5, 3000, 7000, 9000])
            sent = hour * 3600 + i * 80
            at = max(0, sent - lag)
            body = f'{{"athlete_id": 1, "sport": "S{i % 2}", "medal": null, "timestamp": "2026-02-06 {at // 3600:02d}:{at // 60 % 60:02d}:{at % 60:02d}"}}'
            rows.append((hour, ("t", i % 3, hour * 40 + i, sent, None, body), at if sent - at <= 7200 else None, f"S{i % 2}"))
    for first in (0, 5, 8):
        for hour in range(first, {0: 5, 5: 8, 8: 12}[first]):
            part = spark.createDataFrame([r[1] for r in rows if r[0] == hour], "topic string, partition int, offset long, s long, key string, value string")
            stamp = F.to_timestamp(F.lit("2026-02-06 00:00:00")) + F.make_dt_interval(secs=F.col("s"))
            part.withColumn("kafka_ts", stamp).drop("s").coalesce(1).write.parquet(f"{src}/hour{hour:02}")
        count_windows(parsed_stream(file_messages(spark, src + "/*", max_files_per_trigger=1)), out, ck)  # stopped and started again each time
        expected = {}
        for hour, _, at, sport in rows:
            if hour < {0: 5, 5: 8, 8: 12}[first] and at is not None:
                expected[at // 3600, sport] = expected.get((at // 3600, sport), 0) + 1
        found = read_windows(spark, out).select(F.hour("window_start"), "sport", "messages").collect()
        assert sorted(map(tuple, found)) == sorted((*k, n) for k, n in expected.items())
    closed = spark.read.parquet(f"{out}/closed")
    assert closed.select("window_start", "sport").distinct().count() == closed.count() == 2 * 9
    open_windows = spark.read.parquet(f"{out}/open").groupBy("batch").agg(F.countDistinct("window_start").alias("n")).collect()
    assert len(open_windows) == 12 and max(r.n for r in open_windows) <= 4
