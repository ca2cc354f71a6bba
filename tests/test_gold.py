"""Pre-aggregated pair averages against the materialised join, on rows made here."""

import math
import random
from collections import defaultdict

from pyspark.sql import functions as F

from podium.functions.parsing import as_double
from podium.operators.gold import average_by, pair_join, rollup_average, weighted_quantiles

RESULT_SCHEMA = "athlete_id string, sport string, medal string, country_noc string"
BIO_SCHEMA = "athlete_id string, sex string, country_noc string, height string, weight string"


def _rows(seed=7):
    rng = random.Random(seed)
    ids = ["1", "2", "3", "None", " 4", "4", "5"]
    results = [(rng.choice(ids), rng.choice(["Rowing", "Judo"]), rng.choice(["Gold", "None"]), rng.choice(["FRA", "fra"])) for _ in range(60)]
    results += [("1", "Rowing", "Gold", "FRA")] * 5  # a hot id, repeated
    measures = ["180", " 175 ", "1,80", "", "None", "74kg", "1.8e2", "170180", None, "NaN"]
    bio = [(rng.choice(ids + ["9"]), rng.choice(["Male", "Female"]), rng.choice(["FRA", "GER"]), rng.choice(measures), rng.choice(measures)) for _ in range(14)]
    bio += [("None", "Male", "FRA", "190", "90"), ("None", "Male", "FRA", "None", "None")]
    return results, bio


def _num(x):
    try:
        if x is None or x.strip() == "" or x.strip().lower().endswith(("d", "f")) and x.strip().lower() not in ("inf",):
            return None
        return float(x)
    except ValueError:
        return None


def _brute(results, bio):
    groups = defaultdict(lambda: [0.0, 0, 0.0, 0])
    for r in results:
        for b in bio:
            if r[0] is not None and r[0] == b[0]:
                g = groups[(r[1], r[2], b[1], b[2])]
                h, w = _num(b[3]), _num(b[4])
                if h is not None:
                    g[0] += h
                    g[1] += 1
                if w is not None:
                    g[2] += w
                    g[3] += 1
    return {k: (v[0] / v[1] if v[1] else None, v[2] / v[3] if v[3] else None) for k, v in groups.items()}


def _close(a, b):
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return abs(a - b) <= 1e-9 * max(1.0, abs(b))


def test_average_by_equals_materialised_join(spark):
    results, bio = _rows()
    r = spark.createDataFrame(results, RESULT_SCHEMA)
    b = spark.createDataFrame(bio, BIO_SCHEMA)
    got = {(x.sport, x.medal, x.sex, x.country_noc): (x.avg_height, x.avg_weight) for x in average_by(r, b).collect()}
    want = _brute(results, bio)
    assert got.keys() == want.keys()
    for k in want:
        assert _close(got[k][0], want[k][0]) and _close(got[k][1], want[k][1]), k


def test_average_by_one_timestamp_and_counts(spark):
    results, bio = _rows(3)
    r = spark.createDataFrame(results, RESULT_SCHEMA)
    b = spark.createDataFrame(bio, BIO_SCHEMA)
    out = average_by(r, b, with_counts=True)
    assert out.select("timestamp").distinct().count() == 1
    joined = pair_join(r, b)
    assert out.agg(F.sum("pairs")).first()[0] == joined.count()
    for row in out.collect():
        assert row.height_read + row.height_bad <= row.pairs
        assert (row.avg_height is None) == (row.height_read == 0)


def test_rollup_levels_and_grand_total(spark):
    results, bio = _rows(11)
    r = spark.createDataFrame(results, RESULT_SCHEMA)
    b = spark.createDataFrame(bio, BIO_SCHEMA)
    out = rollup_average(r, b).collect()
    levels = {x.level for x in out}
    assert levels <= {0, 1, 2, 3, 4} and 0 in levels
    total = [x for x in out if x.level == 0][0]
    pairs = pair_join(r, b).select(as_double(F.col("bio_height")).alias("h"))
    assert _close(total.avg_height, pairs.agg(F.avg("h")).first()[0])


def test_weighted_quantiles_match_sorted_positions(spark):
    rng = random.Random(5)
    rows = [("g", float(rng.randint(150, 200)), rng.randint(1, 4)) for _ in range(50)] + [("h", 7.0, 3)]
    df = spark.createDataFrame(rows, "k string, v double, w long")
    got = {x.k: x for x in weighted_quantiles(df, ["k"], "v", "w", {"p50": 0.5, "p90": 0.9}).collect()}
    for key in ("g", "h"):
        values = sorted(v for k, v, w in rows if k == key for _ in range(w))
        n = len(values)
        assert got[key].n == n
        assert got[key].p50 == values[math.ceil(0.5 * n) - 1]
        assert got[key].p90 == values[math.ceil(0.9 * n) - 1]


def test_sport_folders_keep_every_sport_text(spark):
    from podium.session import run_dir
    from podium.sources.tables import read_zone, write_zone

    df = spark.createDataFrame([("", 1.0), ("1500", 2.0), ("A, b.'\"", 3.0), ("None", 4.0)], "sport string, v double")
    path = run_dir(spark, "test-folders")
    write_zone(df.withColumn("sport_folder", F.col("sport")), path, partition_by=("sport_folder",))
    back = read_zone(spark, path)
    assert sorted((r.sport, r.v) for r in back.select("sport", "v").collect()) == sorted((r.sport, r.v) for r in df.collect())
    assert back.where(F.col("sport_folder") == "1500").select("sport").first()[0] == "1500"


def test_pairs_of_a_frequent_id_are_shared_by_tasks(spark):
    results = [("None", f"s{i}", None, "FRA") for i in range(100)] + [("1", "Judo", None, "FRA"), (None, "Judo", None, "FRA")]
    bio = [("None", "Male", f"c{i}", None, None) for i in range(1000)] + [("1", "Male", "FRA", None, None)] * 2 + [(None, "Male", "FRA", None, None)] * 60
    r, b = spark.createDataFrame(results, RESULT_SCHEMA), spark.createDataFrame(bio, BIO_SCHEMA)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        pairs = pair_join(r, b).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    frequent = [x for x in pairs if x.athlete_id == "None"]
    assert len(pairs) - len(frequent) == 2
    assert len({(x.sport, x.bio_country_noc) for x in frequent}) == len(frequent) == 100_000
    assert len({x.task for x in frequent}) > 3
