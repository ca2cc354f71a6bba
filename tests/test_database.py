"""The range rule of partitioned database reads, and measure validation."""

from pyspark.sql import functions as F

from podium.plans.database import measure_check
from podium.sources.jdbc import range_index


def test_range_index_spreads_every_row_once(spark):
    # 2 000 ids, i*1000 - 5000, NULL at every 500th: values below, inside and above the bounds.
    rows = [(None if i % 500 == 0 else i * 1000 - 5000,) for i in range(2000)]
    df = spark.createDataFrame(rows, "athlete_id long")
    per = {r.r: (r.n, r.nulls) for r in df.groupBy(range_index(F.col("athlete_id")).alias("r")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("athlete_id").isNull()).alias("nulls")).collect()}
    assert sum(n for n, _ in per.values()) == 2000
    assert set(per) <= set(range(10))
    assert per[0] == (108, 4)
    assert per[9][0] == 1093


def test_measure_check_reasons(spark):
    rows = [(None, 180.0, 70.0), (0, 180.0, 70.0), (5, 99.0, 70.0), (6, float("nan"), 70.0), (7, 180.0, 251.0), (8, None, None), (9, 250.0, 20.0)]
    df = spark.createDataFrame(rows, "athlete_id long, height double, weight double")
    got = [r.reason for r in measure_check(df).orderBy(F.col("athlete_id").asc_nulls_first()).collect()]
    assert got == ["null_id", "bad_id", "bad_height", "bad_height", "bad_weight", None, None]
