"""Distinct rows, and result rows whose athlete is unknown."""

from podium.functions.rows import distinct_rows
from podium.plans.lake import results_without_bio
from podium.plans.tables import BIO, BIO_COLUMNS, RESULT_COLUMNS, RESULTS


def test_rows_are_dealt_out_before_they_are_compared(spark):
    rows = [("a", None), ("a", None), (None, "a"), ("", None), ("a", "b"), ("a", "b")]
    found = distinct_rows(spark.createDataFrame(rows, "`x.y` string, z string"))
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, set(rows)))
    plan = distinct_rows(spark.createDataFrame(rows, "x string, y string"))._jdf.queryExecution().sparkPlan().toString()
    plan = plan.splitlines()
    exchanges = [i for i, line in enumerate(plan) if "Exchange" in line]
    assert exchanges and max(i for i, line in enumerate(plan) if "Aggregate" in line) < exchanges[-1], plan


def test_results_of_unknown_athletes_are_found_without_sorting_all(spark, tmp_path):
    def table(name, columns, ids):
        rows = [tuple(i if c == "athlete_id" else "é1" for c in columns) for i in ids]
        spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns)).write.parquet(f"{tmp_path}/{name}.parquet")

    table(RESULTS, RESULT_COLUMNS, ["1", "2", "2", "2é", "3", None, " 1"])
    table(BIO, BIO_COLUMNS, ["1", "é3", "4", "4"])
    found = results_without_bio(spark, str(tmp_path))
    assert found.columns == list(RESULT_COLUMNS)
    assert sorted((r.athlete_id, r.sport) for r in found.collect()) == [(" 1", "1"), ("2", "1"), ("None", "1")]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan, plan
