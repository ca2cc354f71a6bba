"""Jobs over the typed database athlete table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.text import silver
from podium.operators.gold import average_by
from podium.plans.lake import silver_tables
from podium.plans.tables import bio_db
from podium.session import run_dir
from podium.sources.jdbc import range_index
from podium.sources.tables import read_zone, write_zone
from podium.zones import Zones


def jdbc_partition_counts(spark: SparkSession, root: str, lower_bound: int = 1, upper_bound: int = 1_000_000, num_partitions: int = 10) -> DataFrame:
    """How a range-partitioned read spreads the table over its ranges, empty ranges included."""
    table = bio_db(spark, root)
    per = table.groupBy(range_index(F.col("athlete_id"), lower_bound, upper_bound, num_partitions).alias("range_index")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("athlete_id").isNull()).alias("null_ids"),
        F.min("athlete_id").alias("min_id"),
        F.max("athlete_id").alias("max_id"),
    )
    ranges = spark.range(num_partitions).select(F.col("id").cast("int").alias("range_index"))
    out = ranges.join(per, "range_index", "left")
    return out.select("range_index", F.coalesce("rows", F.lit(0)).alias("rows"), F.coalesce("null_ids", F.lit(0)).alias("null_ids"), "min_id", "max_id")


def measure_check(table: DataFrame) -> DataFrame:
    """Each row with the first reason it is unfit to load, NULL when it passes."""
    height, weight, aid = F.col("height"), F.col("weight"), F.col("athlete_id")
    reason = (
        F.when(aid.isNull(), "null_id")
        .when(aid < 1, "bad_id")
        .when(height.isNotNull() & ~(height.between(100, 250) & ~F.isnan(height)), "bad_height")
        .when(weight.isNotNull() & ~(weight.between(20, 250) & ~F.isnan(weight)), "bad_weight")
    )
    return table.withColumn("reason", reason)


def validate_bio_db_measures(spark: SparkSession, root: str) -> DataFrame:
    """Passing rows to silver, failing rows with their reason to quarantine."""
    zones = Zones(run_dir(spark, "validate-bio-db"))
    checked = measure_check(bio_db(spark, root))
    write_zone(checked.where(F.col("reason").isNull()).drop("reason"), zones.silver("athlete_bio_db"))
    write_zone(checked.where(F.col("reason").isNotNull()), zones.quarantine("athlete_bio_db"))
    passed = read_zone(spark, zones.silver("athlete_bio_db")).withColumn("reason", F.lit(None).cast("string"))
    return passed.unionByName(read_zone(spark, zones.quarantine("athlete_bio_db")))


def gold_avg_stats_db_bio(spark: SparkSession, root: str) -> DataFrame:
    """Gold averages with the typed database table as the athlete dimension.

    Database ids are compared as plain decimal text; heights and weights
    are averaged as stored.
    """
    results, _ = silver_tables(spark, root)
    dims = silver(bio_db(spark, root)).withColumn("athlete_id", F.col("athlete_id").cast("string"))
    path = Zones(run_dir(spark, "gold-db")).gold("avg_stats")
    write_zone(average_by(results, dims, reader=lambda c: c), path)
    return read_zone(spark, path)
