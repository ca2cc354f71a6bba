"""Silver text cleaning and the silver step."""

import math
import re

from pyspark.sql import functions as F

from podium.functions.text import KEPT_CHARACTERS, KEPT_RUN, clean_columns, clean_text, map_string_columns, silver, truncate_cell

CASES = [
    (None, "None"),
    ("", ""),
    ("José 😀-1", "Jos 1"),
    ("😀", ""),
    ("1999-01-02", "19990102"),
    ("-5.2", "5.2"),
    ("1e-5", "1e5"),
    ("a\tb\nc", "abc"),
    ("170-180", "170180"),
    ("Épée, Individual, Men", "pe, Individual, Men"),
    ("=3", "3"),
    ("5 r1/3", "5 r13"),
    ("Silver ", "Silver "),
    ("abc\n", "abc"),
    ("\nabc", "abc"),
    ("a b​c", "abc"),
    ("it's \"ok\", 1.5", "it's \"ok\", 1.5"),
]


def test_clean_text_cases(spark):
    df = spark.createDataFrame([(i, x) for i, (x, _) in enumerate(CASES)], "i int, x string")
    got = {r.i: r.c for r in df.select("i", clean_text(F.col("x")).alias("c")).collect()}
    for i, (_, want) in enumerate(CASES):
        assert got[i] == want, CASES[i]


def test_clean_text_keeps_null_when_asked(spark):
    df = spark.createDataFrame([(None,), ("None",), ("😀",)], "x string")
    got = [r.c for r in df.select(clean_text(F.col("x"), null_token=None).alias("c")).collect()]
    assert got == [None, "None", ""]


def test_clean_text_laws(spark):
    df = spark.createDataFrame([(x,) for x, _ in CASES], "x string")
    once = df.select(clean_text(F.col("x")).alias("c"))
    rows = once.select("c", clean_text(F.col("c")).alias("cc")).collect()
    allowed = set("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789,.'\" ")
    assert KEPT_CHARACTERS.startswith("a-zA-Z0-9")
    for r in rows:
        assert r.c == r.cc
        assert r.c is not None and set(r.c) <= allowed


def test_map_string_columns_keeps_types_order_and_odd_names(spark):
    df = spark.createDataFrame([(1, "a-b", 2.5, "x.y")], "n int, `s.t` string, d double, u string")
    out = map_string_columns(df, lambda c: F.upper(c), exclude=["u"])
    assert out.columns == df.columns
    assert [f.dataType.simpleString() for f in out.schema] == ["int", "string", "double", "string"]
    assert tuple(out.first()) == (1, "A-B", 2.5, "x.y")


def test_silver_merges_rows_equal_after_cleaning(spark):
    df = spark.createDataFrame([("José", "a"), ("Jos", "a"), ("Jos", "a"), (None, "a"), ("None", "a")], "x string, y string")
    assert sorted(tuple(r) for r in silver(df).collect()) == [("Jos", "a"), ("None", "a")]
    kept_null = silver(df, null_token=None).collect()
    assert len(kept_null) == 3


def test_distinct_treats_null_nan_and_signed_zero_as_equal(spark):
    rows = [(1, None), (1, None), (2, 0.0), (2, -0.0), (3, math.nan), (3, math.nan)]
    df = spark.createDataFrame(rows, "k int, v double")
    assert silver(df).count() == 3


def test_clean_columns_row_for_row(spark):
    df = spark.createDataFrame([("a😀",), ("a😀",), (None,)], "x string")
    assert [r.x for r in clean_columns(df).collect()] == ["a", "a", "None"]


def test_truncate_cell(spark):
    df = spark.createDataFrame([("x" * 20,), ("y" * 21,)], "s string")
    got = [r.t for r in df.select(truncate_cell(F.col("s")).alias("t")).collect()]
    assert got == ["x" * 20, "y" * 17 + "..."]


def test_kept_runs_hold_exactly_the_kept_characters():
    text = "".join(map(chr, range(0x3000)))
    assert re.findall(KEPT_RUN, text) == re.findall(f"[{KEPT_CHARACTERS}]+", text)
