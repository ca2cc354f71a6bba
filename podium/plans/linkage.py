"""Matching the athletes of two sources that share no ids and misspell names."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.plans.athletes import CLOSE, POSSIBLE
from podium.session import run_dir

FACTS = ("name", "sex", "birth_year", "country_noc", "height", "weight")


def name_variants(name: Column) -> Column:
    """Hashes of a name as it is and with any one character left out.

    Two names with one character lost, added or changed, or two neighbours
    swapped, have a variant in common.
    """
    shorter = F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: F.xxhash64(F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name)))))
    return F.array_distinct(F.array_append(shorter, F.xxhash64(name)))


def candidates(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs of athletes with almost the same name and the same birth year or country: both ids and a code of what agrees.

    The code has a digit to base 3 for each of ``FACTS``: 1 if it agrees,
    0 if not, 2 if a side lacks it. For names, 1 means equal, 0 almost equal.
    """

    def keyed(side: DataFrame, name: str) -> DataFrame:
        both = F.array(*(F.when(F.col(c).isNotNull(), F.xxhash64(F.lit(c), c)) for c in ("birth_year", "country_noc")))
        parts = side.where("length(name) > 0").select(F.col("athlete_id").alias(name), F.explode(F.array_compact(both)).alias("also"), name_variants(F.upper("name")).alias("v"))
        return parts.select(name, "also", F.explode("v").alias("v"))

    def facts(side: DataFrame, name: str) -> DataFrame:
        return side.select(F.col("athlete_id").alias(f"{name}_id"), F.struct(F.upper("name").alias("name"), *FACTS[1:]).alias(name)).hint("merge")

    # Spark takes a side for as small as its compressed file, before names grow to their variants, and would broadcast it.
    met = keyed(left, "left_id").hint("merge").join(keyed(right, "right_id"), ["v", "also"]).select("left_id", "right_id").distinct()
    pairs = met.join(facts(left, "left"), "left_id").join(facts(right, "right"), "right_id")

    def agree(c: str) -> Column:
        a, b = F.col(f"left.{c}"), F.col(f"right.{c}")
        return F.coalesce((F.abs(a - b) < CLOSE if c in POSSIBLE else a == b).cast("int"), F.lit(2))

    code = sum((agree(c) * 3**i for i, c in enumerate(FACTS)), F.lit(0))
    return pairs.select("left_id", "right_id", code.alias("code"))


def chances(codes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """The chance that a pair with each code is one person, learned from how often the codes occur.

    Expectation-maximisation for two kinds of pairs, same and different
    persons, in which facts agree independently. No known matches are needed.
    """
    digits = codes[:, None] // 3 ** np.arange(len(FACTS)) % 3
    agrees, known = digits == 1, digits != 2
    share, rates = 0.5, np.array([np.full(len(FACTS), 0.9), np.full(len(FACTS), 0.3)])
    for _ in range(rounds):
        logs = np.where(known[None], np.where(agrees[None], np.log(rates)[:, None], np.log1p(-rates)[:, None]), 0).sum(axis=2)
        same = 1 / (1 + np.exp(np.clip(logs[1] - logs[0] + np.log1p(-share) - np.log(share), -700, 700)))
        weights = np.array([same * counts, (1 - same) * counts])
        # One pair more on either side keeps all rates off 0 and 1.
        share = (weights[0].sum() + 1) / (counts.sum() + 2)
        rates = (weights @ agrees + 1) / (weights @ known + 2)
    return same


def link_athletes(left: DataFrame, right: DataFrame, least: float = 0.5) -> DataFrame:
    """Each athlete of ``right`` with the athlete of ``left`` judged to be the same person, and the chance that this is right.

    Both have one row per ``athlete_id`` with ``FACTS``. Two are linked if each
    is the other's single most likely match, with a chance of at least
    ``least``; so nobody is linked twice, and ties stay open. Without a link,
    ``linked_id`` and ``probability`` are NULL. Ids serve as names of rows only.
    """
    spark = left.sparkSession
    path = run_dir(spark, "athlete-pairs")
    candidates(left, right).write.parquet(path)
    pairs = spark.read.parquet(path)
    # At most 3 ** 6 codes.
    codes = np.array([tuple(r) for r in pairs.groupBy("code").count().collect()], dtype="int64").reshape(-1, 2)
    learned = spark.createDataFrame(list(zip(codes[:, 0].tolist(), chances(codes[:, 0], codes[:, 1]).tolist())), "code int, probability double")
    scored = pairs.join(F.broadcast(learned), "code").where(F.col("probability") >= least)

    def single_best(side: str, other: str) -> DataFrame:
        tops = scored.groupBy(side).agg(F.max(F.struct("probability", other)).alias("hi"), F.max(F.struct("probability", (-F.col(other)).alias("o"))).alias("lo"))
        return tops.where(F.col(f"hi.{other}") == -F.col("lo.o")).select(side, f"hi.{other}", "hi.probability")

    links = single_best("right_id", "left_id").join(single_best("left_id", "right_id").drop("probability"), ["left_id", "right_id"])
    links = links.select(F.col("right_id").alias("athlete_id"), F.col("left_id").alias("linked_id"), "probability")
    return right.select("athlete_id").join(links, "athlete_id", "left")


def link_quality(links: DataFrame, left: DataFrame) -> DataFrame:
    """For sources whose ids are known to agree: the share of links that are right, and of athletes in both that are linked rightly."""
    right = F.coalesce(F.col("linked_id") == F.col("athlete_id"), F.lit(False))
    known = links.join(left.select("athlete_id", F.lit(True).alias("_known")), "athlete_id", "left")
    return known.agg(
        F.try_divide(F.count_if(right), F.count("linked_id")).alias("precision"),
        F.try_divide(F.count_if(right), F.count("_known")).alias("recall"),
    )
