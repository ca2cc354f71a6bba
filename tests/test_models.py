"""The medal model finds a signal that is there; filled measures are possible ones."""

import random

from pyspark.sql import functions as F

from podium.plans.lake import silver_tables
from podium.plans.models import imputed_bio, medal_calibration


def test_medal_model_finds_a_planted_signal(spark):
    rng = random.Random(5)
    rows = []
    for aid in range(3000):  # made up: tall rowers mostly win
        sport, height = rng.choice(["Rowing", "Judo"]), rng.uniform(160, 200)
        chance = 0.9 if sport == "Rowing" and height > 180 else 0.1
        rows.append((aid, float(rng.random() < chance), "Male", sport, "NOR", 25.0, height, 80.0))
    entries = spark.createDataFrame(rows, "aid long, label double, sex string, sport string, noc string, age double, height double, weight double")
    found = medal_calibration(entries).collect()
    assert found[0].heldout_auc > 0.75
    assert sum(r.entries for r in found) > 400
    assert all(abs(r.mean_predicted - r.observed_rate) < 0.35 for r in found if r.entries > 50)


def test_filled_measures_are_possible_ones(spark, sf001):
    filled = imputed_bio(*silver_tables(spark, sf001))
    wrong = ~F.col("height_filled").between(100, 250) | ~F.col("weight_filled").between(20, 250)
    assert filled.where(wrong).count() == 0 and filled.where("height_imputed").count() > 0
