"""Readings of ids, medals, codes, years, numbers and event times."""

import datetime as dt

from pyspark.sql import functions as F

from podium.functions import parsing as P


def _one(spark, expr, values, typ="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {typ}")
    return [r.o for r in df.orderBy("i").select(expr(F.col("v")).alias("o")).collect()]


def test_athlete_id(spark):
    values = ["123", " 123 ", "123.0", "123.00", "1.5", "abc", "", None, "-7", "99999999999999999999", " 123"]
    assert _one(spark, P.athlete_id, values) == [123, 123, 123, None, None, None, None, None, -7, None, 123]


def test_medal_and_codes(spark):
    assert _one(spark, P.medal, ["Gold", " GOLD", "bronze ", "Silver ", "", None, "Golden"]) == ["gold", "gold", "bronze", "silver", None, None, None]
    assert _one(spark, P.country_code, [" fra", "FRA ", "", None]) == ["FRA", "FRA", None, None]
    assert _one(spark, P.sex_of, ["M", " male", "FEMALE", "f", "x", None]) == ["Male", "Male", "Female", "Female", None, None]


def test_first_year(spark):
    values = ["1996 Summer Olympics", "2 January 1918", "19990102", "no year", None, "born 12345 in 1950"]
    assert _one(spark, P.first_year, values) == [1996, 1918, None, None, None, 1950]


def test_as_double_reads_like_a_sql_cast(spark):
    values = ["180", " 182.4 ", "1.8e2", ".5", "5.", "-74", "", "None", "1,80", "74kg", "unknown", "1d", "1.5f", "170180"]
    assert _one(spark, P.as_double, values) == [180.0, 182.4, 180.0, 0.5, 5.0, -74.0, None, None, None, None, None, None, None, 170180.0]


def test_event_time_text_is_utc_whatever_the_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2026-02-06 00:01:02",), ("2026-02-06T00:01:02.500Z",), ("2026-02-06",), (None,)], "t string")
        got = [r.u for r in df.select(F.unix_micros(P.utc_timestamp_text(F.col("t"))).alias("u")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    base = int(dt.datetime(2026, 2, 6, 0, 1, 2, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert got == [base, base + 500_000, None, None]


def test_whole_seconds_cut_toward_zero(spark):
    df = spark.createDataFrame([(1_500_000,), (-1_500_000,)], "d long")
    out = df.select(P.whole_seconds_between(F.timestamp_micros(F.col("d")), F.timestamp_micros(F.lit(0))).alias("s"))
    assert [r.s for r in out.collect()] == [1, -1]
