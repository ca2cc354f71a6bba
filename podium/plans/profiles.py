"""Athlete profiles for the pages of an application: one document each, with bio and whole career."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.messages import to_message_frame
from podium.plans.athletes import athlete_dimension, result_readings
from podium.plans.tables import bronze_results
from podium.session import run_dir
from podium.sources.sinks import Sink, parquet_sink
from podium.sources.tables import read_zone, write_zone
from podium.zones import Zones

MEDALS = ("Gold", "Silver", "Bronze")


def athlete_profiles(athletes: DataFrame, results: DataFrame) -> DataFrame:
    """One row per athlete id of either side, with its sports and, by games year, its entries and medals.

    Results are first counted per athlete and year, so an athlete's list is as
    long as its career, however many rows it has. Results without a year come last.
    """
    medals = [F.count_if(F.col("medal") == m).alias(m.lower()) for m in MEDALS]
    years = results.where("athlete_id is not null").groupBy("athlete_id", "games_year").agg(
        F.count(F.lit(1)).alias("entries"), *medals, F.collect_set("sport").alias("sports")
    )
    element = F.struct("games_year", "entries", *(m.lower() for m in MEDALS))
    in_order = F.array_sort(F.collect_list(F.struct(F.col("games_year").isNull().alias("last"), "games_year", element.alias("games"))))
    careers = years.groupBy("athlete_id").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("sports")))).alias("sports"), in_order["games"].alias("career")
    )
    both = athletes.select("athlete_id", "name", "sex", "birth_year", "country_noc").join(careers, "athlete_id", "full")
    # An athlete without results has empty lists, not missing ones.
    return both.withColumns({c: F.coalesce(c, F.array().cast(careers.schema[c].dataType)) for c in ("sports", "career")})


def publish_athlete_profiles(spark: SparkSession, root: str, lake: str | None = None, topic: Sink | None = None) -> DataFrame:
    """Replace the profiles in the gold zone and send each as a JSON message with the athlete's id as its key.

    The messages are made from the written table, so readers of either see the
    same profiles; a topic that keeps the newest message per key holds them all.
    """
    run = run_dir(spark, "profiles")
    path = Zones(lake or run).gold("athlete_profiles")
    write_zone(athlete_profiles(athlete_dimension(spark, root), result_readings(bronze_results(spark, root))), path)
    profiles = read_zone(spark, path)
    (topic or parquet_sink(f"{run}/topic")).write(to_message_frame(profiles, F.col("athlete_id").cast("string")))
    return profiles
