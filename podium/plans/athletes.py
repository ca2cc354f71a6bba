"""One typed row per athlete, and the jobs built on it: analysis-ready results, build gaps, reconciliation, lost ids.

Raw bio rows repeat and contradict each other, so joins on them multiply
results. Here each athlete gets one row of the readings that most of its bio
rows share, and joins with results keep their row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions import parsing as P
from podium.functions.rows import distinct_rows
from podium.operators.layout import along_curve, files_read
from podium.plans.tables import RESULTS, bio_db, bronze_bio, bronze_results
from podium.session import run_dir
from podium.sources.tables import read_zone, write_zone
from podium.zones import Zones

READINGS = ("name", "sex", "birth_year", "height", "weight", "country_noc")
#: Heights in centimetres and weights in kilograms that an athlete may have.
POSSIBLE = {"height": (100, 250), "weight": (20, 250)}
#: Heights and weights this close agree: one side may hold rounded values.
CLOSE = 0.75


def _possible(value: Column, measure: str) -> Column:
    return F.when(value.between(*POSSIBLE[measure]), value)


def bio_readings(bio: DataFrame) -> DataFrame:
    """The id and the typed readings of each row of a text bio table; rows without an id drop out."""
    read = bio.select(
        P.athlete_id("athlete_id").alias("athlete_id"),
        P.trimmed("name").alias("name"),
        P.sex_of(P.trimmed("sex")).alias("sex"),
        P.first_year("born").alias("birth_year"),
        *(_possible(P.as_double(P.trimmed(m)), m).alias(m) for m in POSSIBLE),
        F.upper(P.trimmed("country_noc")).alias("country_noc"),
    )
    return read.where(F.col("athlete_id").isNotNull())


def database_readings(bio: DataFrame) -> DataFrame:
    """The same readings of the typed database table."""
    read = bio.select(
        "athlete_id",
        P.trimmed("name").alias("name"),
        P.sex_of(P.trimmed("sex")).alias("sex"),
        F.year("born").alias("birth_year"),
        *(_possible(F.col(m), m).alias(m) for m in POSSIBLE),
        F.upper(P.trimmed("country_noc")).alias("country_noc"),
    )
    return read.where(F.col("athlete_id").isNotNull())


def one_row_per_athlete(bio: DataFrame) -> DataFrame:
    """Each athlete's most frequent readings, the smallest on ties, with its distinct rows and conflicting columns."""
    agreed = [F.mode(c, deterministic=True).alias(c) for c in READINGS]
    conflicts = sum((F.coalesce(F.min(c) != F.max(c), F.lit(False)).cast("int") for c in READINGS), F.lit(0))
    rows = bio_readings(distinct_rows(bio))
    return rows.groupBy("athlete_id").agg(*agreed, F.count(F.lit(1)).alias("bio_rows"), conflicts.alias("conflicts"))


def athlete_dimension(spark: SparkSession, root: str) -> DataFrame:
    """One typed row per athlete, chosen from repeated and conflicting bio rows."""
    return one_row_per_athlete(bronze_bio(spark, root))


def result_readings(results: DataFrame) -> DataFrame:
    """One typed row per distinct result row."""
    place = P.trimmed("pos")
    return distinct_rows(results).select(
        P.athlete_id("athlete_id").alias("athlete_id"),
        P.first_year("edition").alias("games_year"),
        F.upper(P.trimmed("country_noc")).alias("country_noc"),
        *(P.trimmed(c).alias(c) for c in ("sport", "event", "result_id")),
        F.when(place.rlike("^=?[0-9]+$"), F.ltrim(place, F.lit("=")).try_cast("int")).alias("place"),
        F.initcap(P.medal(P.trimmed("medal"))).alias("medal"),
    )


def typed_results(results: DataFrame, athletes: DataFrame) -> DataFrame:
    """One typed row per distinct result row, with its athlete's sex, age and build where known."""
    read = result_readings(results)
    known = athletes.select("athlete_id", "sex", "birth_year", "height", "weight")
    age = (F.col("games_year") - F.col("birth_year")).alias("age")
    return read.join(known, "athlete_id", "left").select(*read.columns, "sex", age, "height", "weight")


def analysis_ready_results(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Typed results with their athletes' attributes, written to the gold zone."""
    path = Zones(lake or run_dir(spark, "typed-results")).gold("typed_results")
    write_zone(typed_results(bronze_results(spark, root), athlete_dimension(spark, root)), path)
    return read_zone(spark, path)


def store_results_for_filters(spark: SparkSession, root: str, lake: str | None = None, parts: int = 100) -> DataFrame:
    """Typed results stored for filters on sport, country or games year, and how many files each such filter reads.

    ``parts`` is the number of files; for large tables, choose it so that a
    file holds one row group of some 128 MB.
    """
    path = Zones(lake or run_dir(spark, "results-for-filters")).gold("results_for_filters")
    columns = ("sport", "country_noc", "games_year")
    write_zone(along_curve(analysis_ready_results(spark, root), columns, parts), path)
    return files_read(read_zone(spark, path), columns)


def build_gap(results: DataFrame) -> DataFrame:
    """Per sport and sex, mean height and weight of medallists against other entrants, with Welch's t.

    Each athlete counts once in a sport, however often it entered or won.
    """
    entrants = results.where("athlete_id is not null and sport is not null and sex is not null")
    entrants = entrants.groupBy("sport", "sex", "athlete_id").agg(
        F.max(F.col("medal").isNotNull()).alias("won"), *(F.max(m).alias(m) for m in POSSIBLE)
    )
    each = F.explode(F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in POSSIBLE)))
    values = entrants.select("sport", "sex", "won", each.alias("m")).select("sport", "sex", "won", "m.*")
    medallist, other = F.when(F.col("won"), F.col("value")), F.when(~F.col("won"), F.col("value"))
    groups = values.groupBy("sport", "sex", "measure").agg(
        F.count(medallist).alias("medallists"), F.count(other).alias("others"),
        F.mean(medallist).alias("medallist_mean"), F.mean(other).alias("other_mean"),
        F.var_samp(medallist).alias("vm"), F.var_samp(other).alias("vo"),
    )
    gap = F.col("medallist_mean") - F.col("other_mean")
    error = F.sqrt(F.col("vm") / F.col("medallists") + F.col("vo") / F.col("others"))
    return groups.where("medallists >= 2 and others >= 2").select(
        "sport", "sex", "measure", "medallists", "others", "medallist_mean", "other_mean",
        gap.alias("gap"), F.try_divide(gap, error).alias("t"),
    )


def medallist_build_gap(spark: SparkSession, root: str) -> DataFrame:
    """Whether medal winners are taller or heavier than the other entrants of their sport."""
    return build_gap(typed_results(bronze_results(spark, root), athlete_dimension(spark, root)))


def reconcile(lake: DataFrame, database: DataFrame) -> DataFrame:
    """Per athlete id of either side, whether both have it and which facts agree.

    Both sides come as readings. A fact agrees if any reading of one side
    meets any of the other; it is NULL if a side has none. Only the distinct
    readings of one athlete are held together.
    """

    def sets(side: DataFrame, prefix: str) -> DataFrame:
        side = side.where("athlete_id >= 1").withColumn("name", F.upper("name"))
        return side.groupBy("athlete_id").agg(F.lit(True).alias(prefix), *(F.collect_set(c).alias(f"{prefix}_{c}") for c in READINGS))

    def same(c: str) -> Column:
        a, b = F.col(f"lake_{c}"), F.col(f"database_{c}")
        if c in POSSIBLE:
            agree = F.exists(a, lambda x: F.exists(b, lambda y: F.abs(x - y) < CLOSE))
        else:
            agree = F.arrays_overlap(a, b)
        return F.when((F.size(a) > 0) & (F.size(b) > 0), agree).alias(f"same_{c}")

    both = sets(lake, "lake").join(sets(database, "database"), "athlete_id", "full")
    found = [F.col(side).isNotNull().alias(f"in_{side}") for side in ("lake", "database")]
    order = ("name", "sex", "birth_year", "country_noc", "height", "weight")
    return both.select("athlete_id", *found, *(same(c) for c in order))


def reconcile_bio_with_database(spark: SparkSession, root: str) -> DataFrame:
    """Athletes missing from the lake or the database, and facts that contradict each other."""
    return reconcile(bio_readings(bronze_bio(spark, root)), database_readings(bio_db(spark, root)))


def with_candidates(results: DataFrame, bio: DataFrame) -> DataFrame:
    """Result rows with the number of athletes of their name and country, and the athlete's id if there is just one."""
    keys = {"_name": "athlete", "_code": "country_noc"}
    people = bio.select(P.athlete_id("athlete_id").alias("_id"), F.upper(P.trimmed("name")).alias("_name"), F.upper(P.trimmed("country_noc")).alias("_code"))
    people = people.dropna().groupBy("_name", "_code").agg(F.count_distinct("_id").alias("candidates"), F.min("_id").alias("_id"))
    rows = results.select("*", *(F.upper(P.trimmed(c)).alias(k) for k, c in keys.items()))
    found = rows.join(people, list(keys), "left").withColumn("candidates", F.coalesce("candidates", F.lit(0)))
    return found.select(*results.columns, "candidates", F.when(F.col("candidates") == 1, F.col("_id")).alias("recovered_id"))


def recover_missing_athlete_ids(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Result rows without an athlete id and whom they belong to; all results go, repaired, to the silver zone."""
    results = bronze_results(spark, root)
    lost = P.athlete_id("athlete_id").isNull()
    found = with_candidates(results.where(lost), bronze_bio(spark, root))
    filled = found.withColumn("athlete_id", F.coalesce(F.col("recovered_id").cast("string"), "athlete_id")).select(results.columns)
    write_zone(results.where(~lost).unionByName(filled), Zones(lake or run_dir(spark, "repaired")).silver(f"{RESULTS}_repaired"))
    return found.dropDuplicates()
