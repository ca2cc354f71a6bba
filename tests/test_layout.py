"""Stored results that filters on any of three columns read in part."""

from pyspark.sql import functions as F

from podium.operators.layout import along_curve
from podium.plans.athletes import analysis_ready_results, store_results_for_filters
from podium.session import run_dir
from podium.sources.tables import read_zone
from podium.zones import Zones


def test_filters_skip_files_and_no_row_is_lost(spark, sf001):
    lake = run_dir(spark, "test-layout")
    found = store_results_for_filters(spark, sf001, lake)
    table = read_zone(spark, Zones(lake).gold("results_for_filters"))
    rows = analysis_ready_results(spark, sf001)
    assert table.columns == rows.columns
    assert table.exceptAll(rows).isEmpty() and rows.exceptAll(table).isEmpty()
    files = [r["count"] for r in table.groupBy(F.col("_metadata.file_path")).count().collect()]
    assert len(files) >= 64 and max(files) <= 2 * sum(files) / len(files)
    shares = found.groupBy("filter_column").agg(F.avg(F.col("parts_read") / F.col("parts_total")).alias("share"), F.sum("row_count").alias("n"))
    shares = {r.filter_column: (r.share, r.n) for r in shares.collect()}
    assert set(shares) == {"sport", "country_noc", "games_year"}
    for column, (share, n) in shares.items():
        assert share < 0.5, shares
        assert n == rows.where(F.col(column).isNotNull()).count()


def test_rows_are_not_sorted_to_find_their_place(spark):
    rows = [(f"Sport {i % 5}", None if i % 7 == 0 else i % 11) for i in range(300)]  # made up
    stored = along_curve(spark.createDataFrame(rows, "sport string, year int"), ("sport", "year"), 4)
    assert "SortMergeJoin" not in stored._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, stored.collect()), key=str) == sorted(rows, key=str)
