"""Analytics over the event results: medal tables, rankings, careers, checks.

Ids, medals, codes and years are read from the dirty text with the
expressions of :mod:`podium.functions.parsing`. Aggregations run as
partial + final hash aggregates, so a hot athlete is combined map-side
before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.functions import parsing as P
from podium.functions.rows import distinct_rows
from podium.plans.tables import bronze_bio, bronze_results


def _medal_counts(m) -> list:
    return [F.count_if(m == name).alias(name) for name in P.MEDALS]


def athlete_medal_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per athlete: distinct entries, gold, silver and bronze counts, sports entered."""
    rows = distinct_rows(bronze_results(spark, root))
    rows = rows.select(P.athlete_id("athlete_id").alias("aid"), P.medal("medal").alias("m"), P.strip_spaces("sport").alias("s"))
    return (
        rows.where(F.col("aid").isNotNull())
        .groupBy(F.col("aid").alias("athlete_id"))
        .agg(F.count(F.lit(1)).alias("entries"), *_medal_counts(F.col("m")), F.count_distinct("s").alias("sports"))
    )


def top_medal_athletes(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` athletes with most gold, then silver, then bronze, then smaller id.

    Every result row counts, repeats included. The top-k runs as a
    per-partition take-ordered before a single small merge.
    """
    rows = bronze_results(spark, root).select(P.athlete_id("athlete_id").alias("athlete_id"), P.medal("medal").alias("m"))
    counts = rows.where(F.col("athlete_id").isNotNull() & F.col("m").isNotNull()).groupBy("athlete_id").agg(*_medal_counts(F.col("m")))
    top = counts.orderBy(F.desc("gold"), F.desc("silver"), F.desc("bronze"), F.asc("athlete_id")).limit(k)
    order = Window.orderBy(F.desc("gold"), F.desc("silver"), F.desc("bronze"), F.asc("athlete_id"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "athlete_id", "gold", "silver", "bronze")


def country_medal_table(spark: SparkSession, root: str) -> DataFrame:
    """Medal table by the code athletes competed for, with a shared rank for equal triples.

    The ranking window sees one row per country code, a set bounded by
    the code list, not by the data.
    """
    rows = distinct_rows(bronze_results(spark, root))
    rows = rows.select(P.country_code("country_noc").alias("country_noc"), P.medal("medal").alias("m"))
    table = rows.where(F.col("country_noc").isNotNull() & F.col("m").isNotNull()).groupBy("country_noc").agg(*_medal_counts(F.col("m")))
    order = Window.orderBy(F.desc("gold"), F.desc("silver"), F.desc("bronze"))
    return table.select(
        "country_noc", "gold", "silver", "bronze",
        (F.col("gold") + F.col("silver") + F.col("bronze")).alias("total"),
        F.rank().over(order).cast("int").alias("rank"),
    )


def rank_athletes_within_sport(spark: SparkSession, root: str, places: int = 10) -> DataFrame:
    """Per sport, athletes ranked by gold, silver, bronze; the best ``places`` ranks, ties kept.

    ``rank() <= places`` lets Spark cut each sport to its candidates in a
    partial window-group limit before the shuffle.
    """
    rows = distinct_rows(bronze_results(spark, root))
    rows = rows.select(P.sport_name("sport").alias("sport"), P.athlete_id("athlete_id").alias("athlete_id"), P.medal("medal").alias("m"))
    counts = (
        rows.where(F.col("sport").isNotNull() & F.col("athlete_id").isNotNull() & F.col("m").isNotNull())
        .groupBy("sport", "athlete_id")
        .agg(*_medal_counts(F.col("m")))
    )
    order = Window.partitionBy("sport").orderBy(F.desc("gold"), F.desc("silver"), F.desc("bronze"))
    ranked = counts.withColumn("rank", F.rank().over(order))
    return ranked.where(F.col("rank") <= places).select("sport", "athlete_id", "gold", "silver", "bronze", F.col("rank").cast("int"))


def country_switchers(spark: SparkSession, root: str) -> DataFrame:
    """Athletes who competed for two or more country codes, with the codes."""
    rows = distinct_rows(bronze_results(spark, root))
    rows = rows.select(P.athlete_id("athlete_id").alias("athlete_id"), P.country_code("country_noc").alias("code"))
    per = (
        rows.where(F.col("athlete_id").isNotNull() & F.col("code").isNotNull())
        .groupBy("athlete_id")
        .agg(F.array_sort(F.collect_set("code")).alias("codes"), F.count(F.lit(1)).alias("entries"))
    )
    return per.where(F.size("codes") >= 2).select("athlete_id", "codes", F.size("codes").cast("int").alias("n_codes"), "entries")


def athlete_career_span(spark: SparkSession, root: str) -> DataFrame:
    """Per athlete: first and last games year, distinct games entered, span in years."""
    rows = bronze_results(spark, root).select(
        P.athlete_id("athlete_id").alias("athlete_id"), P.first_year("edition").alias("year"), P.strip_spaces("edition_id").alias("edition_id")
    )
    per = (
        rows.where(F.col("athlete_id").isNotNull() & F.col("year").isNotNull())
        .groupBy("athlete_id")
        .agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"), F.count_distinct("edition_id").alias("editions"))
    )
    return per.select("athlete_id", "first_year", "last_year", "editions", (F.col("last_year") - F.col("first_year")).alias("span_years"))


def non_finish_rates_by_sport(spark: SparkSession, root: str) -> DataFrame:
    """Per sport: distinct entries and the share that did not finish, start, or were disqualified."""
    rows = distinct_rows(bronze_results(spark, root))
    rows = rows.select(P.sport_name("sport").alias("sport"), F.upper(P.strip_spaces("pos")).alias("p"))
    per = rows.where(F.col("sport").isNotNull()).groupBy("sport").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("p") == "DNF").alias("dnf"),
        F.count_if(F.col("p") == "DNS").alias("dns"),
        F.count_if(F.col("p").isin("DQ", "DSQ")).alias("dq"),
    )
    return per.withColumn("non_finish_share", (F.col("dnf") + F.col("dns") + F.col("dq")) / F.col("entries"))


def events_with_medal_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Individual events whose medal counts no tie explains."""
    rows = distinct_rows(bronze_results(spark, root))
    rows = rows.where(F.lower(P.strip_spaces("is_team_sport")) == "false").select(
        P.strip_spaces("result_id").alias("result_id"), P.medal("medal").alias("m"), P.athlete_id("athlete_id").alias("aid")
    )
    per = rows.where(F.col("result_id").isNotNull() & (F.col("result_id") != "")).groupBy("result_id").agg(
        *_medal_counts(F.col("m")), F.count_distinct("aid").alias("entrants")
    )
    odd = ((F.col("gold") == 0) & ((F.col("silver") > 0) | (F.col("bronze") > 0))) | (F.col("gold") > 3) | (F.col("silver") > 3) | (F.col("bronze") > 5)
    return per.where(odd)


def approx_distinct_athletes_by_sport(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Distinct athletes per sport estimated with HyperLogLog++ (relative std. error ``rsd``)."""
    rows = bronze_results(spark, root).select(P.strip_spaces("sport").alias("sport"), P.athlete_id("athlete_id").alias("aid"))
    per = rows.where(F.col("sport").isNotNull() & F.col("aid").isNotNull()).groupBy("sport").agg(
        F.approx_count_distinct("aid", rsd).cast("double").alias("athletes")
    )
    return per


def age_at_games_by_sport(spark: SparkSession, root: str) -> DataFrame:
    """Average, least and greatest age at the games per sport and sex.

    A bio id is used only when all its rows with a birth year agree on the
    year and on sex.
    """
    bio = bronze_bio(spark, root).select(
        P.athlete_id("athlete_id").alias("aid"), P.first_year("born").alias("born_year"), P.sex_of("sex").alias("sex")
    )
    usable = (
        bio.where(F.col("aid").isNotNull() & F.col("born_year").isNotNull())
        .groupBy("aid")
        .agg(
            F.count_distinct("born_year").alias("_years"),
            F.count_distinct(F.coalesce("sex", F.lit("?"))).alias("_sexes"),
            F.min("born_year").alias("born_year"),
            F.min("sex").alias("sex"),
        )
        .where((F.col("_years") == 1) & (F.col("_sexes") == 1) & F.col("sex").isNotNull())
        .select("aid", "born_year", "sex")
    )
    rows = distinct_rows(bronze_results(spark, root)).select(
        P.athlete_id("athlete_id").alias("aid"), P.first_year("edition").alias("games_year"), P.strip_spaces("sport").alias("sport")
    )
    rows = rows.where(F.col("aid").isNotNull() & F.col("sport").isNotNull() & F.col("games_year").isNotNull())
    aged = rows.join(usable, "aid").select("sport", "sex", (F.col("games_year") - F.col("born_year")).alias("age"))
    return aged.groupBy("sport", "sex").agg(
        F.count(F.lit(1)).alias("entries"),
        F.avg("age").alias("avg_age"),
        F.min("age").cast("int").alias("min_age"),
        F.max("age").cast("int").alias("max_age"),
    )


def teammate_components(spark: SparkSession, root: str) -> DataFrame:
    """Athletes clustered by competing together in team events, transitively.

    Two athletes are linked by team rows with equal result id and equal
    country code; every athlete with a team row appears, linked or not.
    """
    from podium.operators.graph import component_sizes, connected_components

    rows = bronze_results(spark, root).where(F.lower(P.strip_spaces("is_team_sport")) == "true")
    rows = rows.select(
        P.athlete_id("athlete_id").alias("node"),
        F.upper(P.strip_spaces("result_id")).alias("rid"),
        P.country_code("country_noc").alias("noc"),
    ).where(F.col("node").isNotNull())
    nodes = rows.select("node").distinct()
    membership = rows.where(F.col("rid").isNotNull() & (F.col("rid") != "") & F.col("noc").isNotNull()).select(
        "node", F.struct("rid", "noc").alias("group")
    )
    comps = component_sizes(connected_components(nodes, membership))
    return comps.select(F.col("node").alias("athlete_id"), "component", "size")


def medals_by_edition_country(spark: SparkSession, root: str) -> DataFrame:
    """Medal table per games edition: each competing country code's medals and its rank there.

    Distinct result rows count once; the rank window runs per edition over
    its country codes only.
    """
    rows = distinct_rows(bronze_results(spark, root))
    rows = rows.select(P.strip_spaces("edition").alias("edition"), P.country_code("country_noc").alias("country_noc"), P.medal("medal").alias("m"))
    table = (
        rows.where(F.col("edition").isNotNull() & (F.col("edition") != "") & F.col("country_noc").isNotNull() & F.col("m").isNotNull())
        .groupBy("edition", "country_noc")
        .agg(*_medal_counts(F.col("m")))
    )
    order = Window.partitionBy("edition").orderBy(F.desc("gold"), F.desc("silver"), F.desc("bronze"))
    return table.select(
        "edition", "country_noc", "gold", "silver", "bronze",
        (F.col("gold") + F.col("silver") + F.col("bronze")).alias("total"),
        F.rank().over(order).cast("int").alias("rank"),
    )
