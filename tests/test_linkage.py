"""Matching of misspelt athletes. All people are made up."""

import random
import string

from pyspark.sql import functions as F

from podium.plans.linkage import candidates, link_athletes, link_quality, name_variants

SCHEMA = "athlete_id long, name string, sex string, birth_year int, height double, weight double, country_noc string"


def misspell(rng, name):
    i = rng.randint(1, len(name) - 2)
    return rng.choice([name[:i] + name[i + 1 :], name[:i] + name[i + 1] + name[i] + name[i + 2 :], name[:i] + "x" + name[i + 1 :], name])


def test_names_one_slip_apart_share_a_variant(spark):
    rng = random.Random(1)
    names = ["".join(rng.choice("abcde ") for _ in range(rng.randint(3, 12))) for _ in range(50)]
    rows = spark.createDataFrame([(n, misspell(rng, n)) for n in names] + [("é", "é")], "a string, b string")
    assert rows.where(~F.arrays_overlap(name_variants(F.col("a")), name_variants(F.col("b")))).isEmpty()


def test_misspelt_athletes_are_found(spark):
    rng = random.Random(2)
    people, source = [], []
    for i in range(600):
        name = "".join(rng.choice(string.ascii_lowercase) for _ in range(rng.choice([3, 9, 12])))
        facts = [rng.choice(["Male", "Female", None]), rng.randint(1950, 1960), 170.0 + rng.randint(0, 20), rng.choice([None, 70.0, 80.0]), rng.choice(["FRA", "USA"])]
        people.append((i, name, *facts))
        if i % 3:
            source.append((i, misspell(rng, name), *(None if rng.random() < 0.05 else f for f in facts)))
    source += [(1000, "nobody like this", "Male", 1950, None, None, "FRA"), (1001, None, None, None, None, None, None), (1002, "", "Male", 1950, 1.0, 1.0, "FRA")]
    twin = ("twin and twin", "Male", 1955, 180.0, 80.0, "USA")  # two alike here, one there: it stays open which it is
    people += [(2000, *twin), (2001, *twin)]
    source.append((2000, *twin))
    left, right = spark.createDataFrame(people, SCHEMA), spark.createDataFrame(source, SCHEMA)
    links = link_athletes(left, right)
    found = {r.athlete_id: r.linked_id for r in links.collect()}
    assert len(found) == len(source) == links.count()
    assert [found[i] for i in (1000, 1001, 1002, 2000)] == [None] * 4
    linked = [v for v in found.values() if v is not None]
    assert len(linked) == len(set(linked))
    quality = link_quality(links, left).first()
    assert quality.precision > 0.97 and quality.recall > 0.9, quality
    nobody = link_athletes(left.limit(0), right)
    assert nobody.count() == len(source) and nobody.where("linked_id is not null").isEmpty()


def test_name_variants_are_never_broadcast(spark, tmp_path):
    rows = [(i, f"person number {i}", "Male", 1950, 170.0, 70.0, "FRA") for i in range(20)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/people")
    people = spark.read.parquet(f"{tmp_path}/people")
    plan = candidates(people, people)._jdf.queryExecution().executedPlan().toString()
    assert [line for line in plan.splitlines() if "SortMergeJoin" in line and "also" in line], plan
