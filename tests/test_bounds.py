"""Queries without an exact reference: error bounds, held-out checks, round trips, laws."""

import json
import math
from collections import Counter

import duckdb
from pyspark.sql import functions as F

from podium.plans import lake, messages, models, results
from podium.streaming import messages as streams
from tests.conftest import DATA_DIR

ROOT = DATA_DIR / "sf0.01"
ID = "CASE WHEN regexp_full_match(regexp_replace(trim(athlete_id), '\\.0$', ''), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(trim(athlete_id), '\\.0$', '') AS BIGINT) END"


def _duck(sql):
    con = duckdb.connect()
    for t in ("athlete_bio", "athlete_event_results", "athlete_bio_db", "result_messages"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{ROOT / (t + '.parquet')}')")
    return con.execute(sql).fetchall()


def test_approx_distinct_within_five_percent(spark):
    exact = dict(_duck(f"SELECT trim(sport), count(DISTINCT {ID}) FROM athlete_event_results WHERE sport IS NOT NULL AND {ID} IS NOT NULL GROUP BY 1"))
    got = {r.sport: r.athletes for r in results.approx_distinct_athletes_by_sport(spark, str(ROOT)).collect()}
    assert got.keys() == exact.keys()
    for sport, n in exact.items():
        assert abs(got[sport] - n) <= 0.05 * n, sport


def test_height_quantiles_positions(spark):
    got = {(r.sport, r.sex): r for r in lake.approx_height_quantiles_by_sport_sex(spark, str(ROOT)).collect()}
    pairs = lake.enrich_results_with_bio(spark, str(ROOT)).select("sport", F.col("bio_sex").alias("sex"), F.col("bio_height").try_cast("double").alias("h"))
    values = {}
    for r in pairs.where(F.col("h").isNotNull()).collect():
        values.setdefault((r.sport, r.sex), []).append(r.h)
    assert got.keys() == values.keys()
    for key, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[key].n == n
        for q, est in ((0.5, got[key].p50), (0.9, got[key].p90)):
            exact = math.ceil(q * n)
            ok = [i + 1 for i, v in enumerate(vs) if v == est]
            assert ok and min(abs(i - exact) for i in ok) <= max(1, 0.01 * n), key


def test_top_message_athletes_bounds(spark):
    parsed = messages.parse_result_messages_table(spark, str(ROOT)).where(F.col("athlete_id").isNotNull())
    counts = Counter(r.athlete_id for r in parsed.select("athlete_id").collect())
    n = sum(counts.values())
    got = {r.athlete_id: r for r in messages.approx_top_message_athletes(spark, str(ROOT)).collect()}
    assert len(got) <= 20
    for a, c in counts.items():
        if c > 0.05 * n:
            assert a in got
    for a, r in got.items():
        assert counts[a] >= 0.001 * n
        assert counts[a] <= r.est_messages <= counts[a] + 0.001 * n
        assert abs(r.share - r.est_messages / n) < 1e-12


def test_lag_quantiles_ranks(spark):
    got = streams.stream_event_lag_quantiles(spark, str(ROOT)).collect()
    parsed = streams.parsed_stream(spark.read.parquet(str(ROOT / "result_messages.parquet"))).where(F.col("et").isNotNull())
    lags = {}
    for r in parsed.select(F.window("kafka_ts", "1 hour").start.alias("h"), ((F.unix_micros("kafka_ts") - F.unix_micros("et")) / 1e6).alias("lag")).collect():
        lags.setdefault(r.h, []).append(r.lag)
    assert {r.hour_start for r in got} == set(lags)
    for r in got:
        vs = sorted(lags[r.hour_start])
        assert r.messages == len(vs) and r.max_lag == vs[-1]
        for q, est in ((0.5, r.p50_lag), (0.99, r.p99_lag)):
            ranks = [i + 1 for i, v in enumerate(vs) if v == est]
            assert ranks and min(abs(k - q * len(vs)) for k in ranks) <= max(1, 0.01 * len(vs))


def test_teammate_components_laws(spark):
    out = results.teammate_components(spark, str(ROOT))
    rows = out.collect()
    assert len({r.athlete_id for r in rows}) == len(rows)
    by_comp = Counter(r.component for r in rows)
    for r in rows:
        assert r.component <= r.athlete_id and r.size == by_comp[r.component]


def test_imputation_beats_the_overall_mean_on_held_out_heights(spark):
    results_df, bio = lake.silver_tables(spark, str(ROOT))
    base = models.imputed_bio(results_df, bio).where(F.col("height").between(100, 250) & F.col("weight").between(20, 250))
    held = base.where(F.abs(F.xxhash64("athlete_id")) % 4 == 0)
    masked = base.withColumn("height", F.when(F.abs(F.xxhash64("athlete_id")) % 4 == 0, F.lit(None).cast("double")).otherwise(F.col("height")))
    from podium.operators.impute import fill_missing

    pred = fill_missing(masked.select("athlete_id", "sex", "sport", "country_noc", "height", "weight"), "height", "weight")
    joined = pred.join(held.select("athlete_id", F.col("height").alias("truth")), "athlete_id").where(F.col("height_imputed"))
    mean = base.agg(F.avg("height")).first()[0]
    err = joined.agg(F.avg(F.abs(F.col("height_filled") - F.col("truth"))).alias("m"), F.avg(F.abs(F.lit(mean) - F.col("truth"))).alias("b")).first()
    assert err.m < err.b


def test_imputed_gold_keeps_groups_and_fills_values(spark):
    out = models.impute_missing_measures(spark, str(ROOT))
    plain = lake.silver_to_gold_avg_stats(spark, str(ROOT))
    assert out.count() == plain.count()
    assert out.agg(F.sum("imputed_height_pairs")).first()[0] > 0
    assert out.where(F.col("avg_height").isNull()).count() <= plain.where(F.col("avg_height").isNull()).count()


def test_medal_model_held_out_calibration(spark):
    out = models.medal_chance_model(spark, str(ROOT)).collect()
    auc = {r.heldout_auc for r in out}
    assert len(auc) == 1 and 0.0 <= auc.pop() <= 1.0
    assert all(0 <= r.bin <= 9 and 0.0 <= r.mean_predicted <= 1.0 for r in out)
    total = models.medal_entries(spark, str(ROOT)).where(F.abs(F.xxhash64("aid")) % 5 == 0).count()
    assert sum(r.entries for r in out) == total


def test_messages_carry_the_rows(spark):
    table = spark.read.parquet(str(ROOT / "athlete_event_results.parquet"))
    sent = messages.encode_results_messages(spark, str(ROOT)).collect()
    assert len(sent) == table.count() and all(r.key is None for r in sent)
    want = Counter(json.dumps({k: v for k, v in r.asDict().items() if v is not None}, sort_keys=True) for r in table.collect())
    assert Counter(json.dumps(json.loads(r.value), sort_keys=True) for r in sent) == want


def test_replicated_messages_parse_back_to_the_table(spark):
    sent = messages.replicate_bio_db(spark, str(ROOT))
    table = spark.read.parquet(str(ROOT / "athlete_bio_db.parquet"))
    from podium.functions.messages import decode_rows
    from podium.plans.tables import BIO_DB_SCHEMA

    back = decode_rows(sent, BIO_DB_SCHEMA)
    assert back.exceptAll(table).count() == 0 and table.exceptAll(back).count() == 0


def test_published_gold_messages(spark):
    sent = [json.loads(r.value) for r in messages.publish_gold_avg_stats(spark, str(ROOT)).collect()]
    gold = lake.silver_to_gold_avg_stats(spark, str(ROOT)).collect()
    assert len(sent) == len(gold) and len({m["timestamp"] for m in sent}) == 1
    want = {(g.sport, g.medal, g.sex, g.country_noc): g for g in gold}
    for m in sent:
        g = want[(m["sport"], m["medal"], m["sex"], m["country_noc"])]
        assert ("avg_height" in m) == (g.avg_height is not None)
        if g.avg_height is not None:
            assert abs(m["avg_height"] - g.avg_height) <= 1e-9 * abs(g.avg_height)
