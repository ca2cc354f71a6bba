"""A lake that grows by landed files, against one made from all rows at once. All rows are made up."""

import threading

import pytest
from pyspark.sql import functions as F

from podium.functions.text import silver
from podium.operators.gold import GOLD_KEYS, average_by
from podium.plans import growth
from podium.plans.tables import BIO, EXPECTED_COLUMNS, GOLD_TABLE, RESULTS
from podium.session import run_dir
from podium.sources.tables import read_zone, side_by_side, write_zone
from podium.zones import Zones


def bio(i, height, country="FRA"):
    return {"athlete_id": f"{i}", "name": f"Name {i}", "sex": "Male", "height": f"{height}", "weight": "70", "country_noc": country}


def result(i, medal=None, sport="Judo"):
    return {"athlete_id": f"{i}", "sport": sport, "medal": medal, "event": f"Event {i}"}


def land(landing, table, name, rows):
    folder = landing / table
    folder.mkdir(parents=True, exist_ok=True)
    columns = EXPECTED_COLUMNS[table]
    (folder / name).write_text("\n".join([",".join(columns), *(",".join(r.get(c) or "" for c in columns) for r in rows), ""]))


def frame(spark, table, rows):
    columns = EXPECTED_COLUMNS[table]
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], ", ".join(f"{c} string" for c in columns))


@pytest.fixture
def lake(spark):
    zones = Zones(run_dir(spark, "test-growth"))
    for table, rows in ((RESULTS, [result(1, "Gold"), result(2)]), (BIO, [bio(1, 180), bio(2, 170)])):
        write_zone(frame(spark, table, rows), zones.bronze(table))
        write_zone(silver(read_zone(spark, zones.bronze(table))), zones.silver(table))
    write_zone(average_by(*(read_zone(spark, zones.silver(t)) for t in (RESULTS, BIO))), zones.gold(GOLD_TABLE))
    return zones


def groups(df):
    return {tuple(r[k] for k in GOLD_KEYS): (r.avg_height, r.pairs_before, r.pairs_after) for r in df.collect()}


def test_each_file_joins_the_lake_once(spark, lake, tmp_path):
    land(tmp_path, RESULTS, "drop 1.csv", [result(1, "Gold"), result(3, "Gold"), result(3, "Gold")])
    land(tmp_path, BIO, "drop_1.csv", [bio(3, 190), bio(2, 172)])
    first = groups(growth.grow_lake(spark, str(tmp_path), lake.root))
    assert first == {("Judo", "Gold", "Male", "FRA"): (185.0, 1, 2), ("Judo", "None", "Male", "FRA"): (171.0, 1, 2)}
    assert [read_zone(spark, lake.bronze(t)).count() for t in (RESULTS, BIO)] == [5, 4]
    assert tuple(read_zone(spark, lake.bronze(BIO)).columns) == EXPECTED_COLUMNS[BIO]

    again = groups(growth.grow_lake(spark, str(tmp_path), lake.root))
    assert again == {k: (height, after, after) for k, (height, _, after) in first.items()}
    assert [read_zone(spark, lake.bronze(t)).count() for t in (RESULTS, BIO)] == [5, 4]

    land(tmp_path, RESULTS, "drop_2.csv", [result(2, "Silver", "Rowing")])
    assert groups(growth.grow_lake(spark, str(tmp_path), lake.root))[("Rowing", "Silver", "Male", "FRA")] == (171.0, 0, 2)


def test_a_failed_run_leaves_the_old_tables(spark, lake, tmp_path, monkeypatch):
    land(tmp_path, RESULTS, "drop_1.csv", [result(2, "Gold")])
    land(tmp_path, BIO, "drop_1.csv", [bio(4, 160)])
    old = sorted(map(tuple, read_zone(spark, lake.gold(GOLD_TABLE)).collect()), key=str)
    broken = F.udf(lambda x: 1 / 0, "double")
    with monkeypatch.context() as patch:
        patch.setattr(growth, "average_by", lambda r, b: average_by(r, b).withColumn("avg_height", broken("sport")))
        with pytest.raises(Exception, match="ZeroDivisionError"):
            growth.grow_lake(spark, str(tmp_path), lake.root)
    assert sorted(map(tuple, read_zone(spark, lake.gold(GOLD_TABLE)).collect()), key=str) == old
    assert groups(growth.grow_lake(spark, str(tmp_path), lake.root))[("Judo", "Gold", "Male", "FRA")][0] == 175.0
    assert read_zone(spark, lake.bronze(RESULTS)).count() == 3


def test_pairs_are_stored_with_the_averages(spark, lake, tmp_path):
    land(tmp_path, RESULTS, "drop_1.csv", [result(2, "Gold")])
    land(tmp_path, BIO, "drop_1.csv", [bio(2, 172)])
    grown = groups(growth.grow_lake(spark, str(tmp_path), lake.root))
    stored = {tuple(r[k] for k in GOLD_KEYS): r.pairs for r in read_zone(spark, lake.gold(GOLD_TABLE)).collect()}
    assert stored == {k: after for k, (_, _, after) in grown.items()} == {("Judo", "Gold", "Male", "FRA"): 3, ("Judo", "None", "Male", "FRA"): 2}


def test_tables_are_worked_on_at_the_same_time(spark):
    both = threading.Barrier(2, timeout=30)
    side_by_side(spark, lambda table: both.wait(), (RESULTS, BIO))
    with pytest.raises(ZeroDivisionError):
        side_by_side(spark, lambda table: 1 / (table == BIO), (RESULTS, BIO))
