"""Gold tables that follow changes, against full rebuilds. All rows are made up."""

import random

import pytest
from pyspark.sql import functions as F

from podium.operators.gold import GOLD_KEYS, average_by
from podium.plans import refresh
from podium.plans.tables import BIO, EXPECTED_COLUMNS, GOLD_TABLE, RESULTS
from podium.session import run_dir
from podium.sources.tables import add_to_zone, read_zone, write_zone
from podium.zones import Zones
from tests.compare import canon

SCHEMAS = {
    RESULTS: "athlete_id string, sport string, medal string, event string",
    BIO: "athlete_id string, sex string, country_noc string, height string, weight string",
}
#: Odd numbers among the measures: not whole billionths, huge, infinite, not numbers.
MEASURES = ["180", "171.5", "None", "", "1e300", "inf", "nan", "0.12345678912345", "66.1", None]


def random_rows(rng, n):
    ids = ["1", "1", "2", "3", "4", "5", "None", None]
    results = {(rng.choice(ids), rng.choice(["Judo", "Luge", None]), rng.choice(["Gold", "None"]), f"{rng.randint(1, 9)}") for _ in range(n)}
    bio = {(rng.choice(ids), rng.choice("MF"), rng.choice(["FRA", "None"]), rng.choice(MEASURES), rng.choice(MEASURES)) for _ in range(n // 2)}
    return {RESULTS: results, BIO: bio}


def write(spark, zones, table, rows, writer=write_zone):
    writer(spark.createDataFrame(sorted(rows, key=str), SCHEMAS[table]), zones.silver(table))


def groups_of(rows, ids):
    """Gold groups in which one of the athletes has a pair."""
    return {(s, m, sex, noc) for i, s, m, _ in rows[RESULTS] for j, sex, noc, _, _ in rows[BIO] if i == j and i in ids}


def check(spark, zones, found, before, after):
    rebuilt = average_by(*(read_zone(spark, zones.silver(t)) for t in (RESULTS, BIO)), stamp=None)
    columns = [*GOLD_KEYS, "avg_height", "avg_weight"]
    assert canon(found.select(columns).collect()) == canon(rebuilt.select(columns).collect())
    ids = {r[0] for t in (RESULTS, BIO) for r in before[t] ^ after[t]} - {None}
    touched = (groups_of(before, ids) | groups_of(after, ids)) & groups_of(after, {r[0] for r in after[BIO]} - {None})
    assert {tuple(r[k] for k in GOLD_KEYS) for r in found.where("touched").collect()} == touched


def test_refreshes_equal_full_rebuilds(spark):
    rng = random.Random(5)
    zones = Zones(run_dir(spark, "test-refresh"))
    before = {RESULTS: set(), BIO: set()}
    for step in range(4):
        after = random_rows(rng, 40 if step else 60)
        if step % 2:  # few changes: rows are added to the results, one athlete's bio is replaced
            more = {r for r in after[RESULTS] if r[0] in ("3", "None")} - before[RESULTS]
            write(spark, zones, RESULTS, more, add_to_zone)
            other = {r for r in before[BIO] if r[0] != "2"} | {("2", "M", "FRA", "190", "inf")}
            after = {RESULTS: before[RESULTS] | more, BIO: other}
        else:
            write(spark, zones, RESULTS, after[RESULTS])
        write(spark, zones, BIO, after[BIO])
        check(spark, zones, refresh.refresh_gold(spark, zones.root), before, after)
        before = after
    # The same rows as one new version: nothing has changed.
    stamps = canon(read_zone(spark, zones.gold(GOLD_TABLE)).select(*GOLD_KEYS, "timestamp").collect())
    write_zone(read_zone(spark, zones.silver(RESULTS)), zones.silver(RESULTS))
    again = refresh.refresh_gold(spark, zones.root)
    assert again.where("touched").isEmpty()
    assert canon(again.select(*GOLD_KEYS, "timestamp").collect()) == stamps


@pytest.mark.parametrize("stop_at", [refresh.TOTALS_TABLE, GOLD_TABLE])
def test_a_stopped_refresh_counts_changes_once(spark, monkeypatch, stop_at):
    zones = Zones(run_dir(spark, "test-refresh-stop"))
    before = random_rows(random.Random(1), 30)
    for table in (RESULTS, BIO):
        write(spark, zones, table, before[table])
    old = canon(refresh.refresh_gold(spark, zones.root).drop("touched").collect())
    more = {("1", "Judo", "Gold", "new"), ("2", "Golf", "Gold", "new")}
    write(spark, zones, RESULTS, more, add_to_zone)

    def stopping(df, path):
        if path.endswith(f"/{stop_at}"):
            df = df.withColumn("pairs", F.raise_error(F.lit("stopped")).cast("long"))
        return write_zone(df, path)

    with monkeypatch.context() as patch:
        patch.setattr(refresh, "write_zone", stopping)
        with pytest.raises(Exception, match="stopped"):
            refresh.refresh_gold(spark, zones.root)
    assert canon(read_zone(spark, zones.gold(GOLD_TABLE)).select(*GOLD_KEYS, "avg_height", "avg_weight", "pairs", "timestamp").collect()) == old
    check(spark, zones, refresh.refresh_gold(spark, zones.root), before, {RESULTS: before[RESULTS] | more, BIO: before[BIO]})


def test_landed_files_reach_gold_once(spark, sf0001):
    lake = run_dir(spark, "test-refresh-landed")
    found = refresh.refresh_gold_with_changes(spark, sf0001, lake)
    touched = found.where("touched").count()
    assert 0 < touched < found.count()
    zones = Zones(lake)
    rebuilt = average_by(*(read_zone(spark, zones.silver(t)) for t in (RESULTS, BIO)), stamp=None)
    columns = [*GOLD_KEYS, "avg_height", "avg_weight"]
    assert canon(found.select(columns).collect()) == canon(rebuilt.select(columns).collect())
    refresh.land_in_silver(refresh.landing_lines(spark, sf0001), zones)
    assert refresh.refresh_gold(spark, lake).where("touched").isEmpty()


def test_silver_results_stay_in_place_when_few_rows_land(spark, monkeypatch):
    columns = {t: ", ".join(f"{c} string" for c in EXPECTED_COLUMNS[t]) for t in (RESULTS, BIO)}
    row = {t: ["1"] * len(EXPECTED_COLUMNS[t]) for t in (RESULTS, BIO)}  # made up
    zones = Zones(run_dir(spark, "test-land"))
    for table in (RESULTS, BIO):
        write_zone(spark.createDataFrame([tuple(row[table])], columns[table]), zones.silver(table))
    texts = {t: [",".join(EXPECTED_COLUMNS[t]), ",".join(row[t]), ",".join(["2"] * len(row[t]))] for t in (RESULTS, BIO)}
    lines = [(t, f"{t}/a.csv", n, line) for t in texts for n, line in enumerate(texts[t], 1)]
    plans = []

    def adding(df, path):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        add_to_zone(df, path)

    monkeypatch.setattr(refresh, "add_to_zone", adding)
    refresh.land_in_silver(spark.createDataFrame(lines, "table_name string, file_name string, line_no long, line string"), zones)
    assert [sorted(r.athlete_id for r in read_zone(spark, zones.silver(t)).collect()) for t in (RESULTS, BIO)] == [["1", "2"]] * 2
    joins = [line for line in plans[0].splitlines() if "LeftSemi" in line]
    assert joins and all("BroadcastHashJoin" in line for line in joins)
