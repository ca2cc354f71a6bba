"""The lake's zone jobs and the gold averages built on them.

bronze -> silver: every text column cleaned (NULL to 'None'), exact
repeats dropped. silver -> gold: results join bio on the athlete id text
and height and weight are averaged per sport, medal, sex and country
code. Jobs that state a zone write it (replacing the folder) and return
what they wrote, read back.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.parsing import as_double
from podium.functions.rows import distinct_rows
from podium.functions.text import clean_columns, silver, truncate_cell
from podium.operators.gold import average_by, pair_join, rollup_average, weighted_quantiles, reduce_pairs
from podium.plans.tables import (
    BIO,
    GOLD_TABLE,
    RESULTS,
    bio_db,
    bronze_bio,
    bronze_results,
)
from podium.session import run_dir
from podium.sources.tables import read_zone, write_zone
from podium.zones import Zones


# ---------------------------------------------------------------- zone steps

def bronze_to_silver(spark: SparkSession, bronze: DataFrame, path: str, exclude: Iterable[str] = (), null_token: str | None = "None") -> DataFrame:
    """Clean and de-duplicate one bronze table and write it to ``path``."""
    write_zone(silver(bronze, null_token, exclude), path)
    return read_zone(spark, path)


def silver_to_gold(spark: SparkSession, results: DataFrame, bio: DataFrame, path: str, **options) -> DataFrame:
    """Gold averages of two silver tables, written to ``path``.

    Averages read text measures as numbers without ever failing: text a
    cast rejects is skipped.
    """
    write_zone(average_by(results, bio, **options), path)
    return read_zone(spark, path)


def silver_tables(spark: SparkSession, root: str, null_token: str | None = "None", bio_exclude: Iterable[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Silver results and silver bio of the bronze tables in ``root``, as plans."""
    results = silver(bronze_results(spark, root), null_token)
    bio = silver(bronze_bio(spark, root), null_token, bio_exclude)
    return results, bio


def _gold_zone(spark: SparkSession, name: str, lake: str | None = None) -> Zones:
    return Zones(lake or run_dir(spark, name))


# ------------------------------------------------------------ silver tables

def clean_text_bio(spark: SparkSession, root: str) -> DataFrame:
    """Every text column of bronze athlete_bio cleaned, row for row, repeats kept."""
    return clean_columns(bronze_bio(spark, root))


def clean_text_results(spark: SparkSession, root: str) -> DataFrame:
    """Every text column of bronze athlete_event_results cleaned, row for row."""
    return clean_columns(bronze_results(spark, root))


def clean_text_keep_nulls_bio(spark: SparkSession, root: str) -> DataFrame:
    """Cleaning of athlete_bio that keeps NULL apart from the text 'None'."""
    return clean_columns(bronze_bio(spark, root), null_token=None)


def distinct_rows_bio_raw(spark: SparkSession, root: str) -> DataFrame:
    """Bronze athlete_bio with exact repeats kept once, values untouched."""
    return distinct_rows(bronze_bio(spark, root))


def distinct_rows_results_raw(spark: SparkSession, root: str) -> DataFrame:
    """Bronze athlete_event_results with exact repeats kept once, values untouched."""
    return distinct_rows(bronze_results(spark, root))


def bronze_to_silver_bio(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Silver athlete_bio, written to the silver zone."""
    zones = _gold_zone(spark, "silver-bio", lake)
    return bronze_to_silver(spark, bronze_bio(spark, root), zones.silver(BIO))


def bronze_to_silver_results(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Silver athlete_event_results, written to the silver zone."""
    zones = _gold_zone(spark, "silver-results", lake)
    return bronze_to_silver(spark, bronze_results(spark, root), zones.silver(RESULTS))


def bronze_to_silver_bio_keep_measures(spark: SparkSession, root: str) -> DataFrame:
    """Silver athlete_bio with height and weight exempt from cleaning."""
    zones = _gold_zone(spark, "silver-bio-measures")
    return bronze_to_silver(spark, bronze_bio(spark, root), zones.silver(BIO), exclude=("height", "weight"))


def silver_bio_db(spark: SparkSession, root: str) -> DataFrame:
    """Silver step over the typed database table: text cleaned, typed columns kept."""
    zones = _gold_zone(spark, "silver-bio-db")
    return bronze_to_silver(spark, bio_db(spark, root), zones.silver("athlete_bio_db"))


def silver_documents_text(spark: SparkSession, root: str) -> DataFrame:
    """Silver cleaning and repeat removal over the document table, ids left out."""
    from podium.sources.tables import read_table

    return silver(read_table(spark, root, "documents").drop("doc_id"))


def preview_silver_bio(spark: SparkSession, root: str) -> DataFrame:
    """Print the first 20 rows of silver bio, long cells cut, as each lake step does."""
    bio = bronze_to_silver(spark, bronze_bio(spark, root), _gold_zone(spark, "silver-preview").silver(BIO))
    preview = bio.limit(20).select(*[truncate_cell(F.col(c)).alias(c) for c in bio.columns])
    preview.show(20, truncate=False)
    return preview


# -------------------------------------------------------------- gold tables

def silver_to_gold_avg_stats(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Gold averages of height and weight per sport, medal, sex and country code."""
    results, bio = silver_tables(spark, root)
    zones = _gold_zone(spark, "gold", lake)
    return silver_to_gold(spark, results, bio, zones.gold(GOLD_TABLE))


def gold_avg_stats_by_sport_folders(spark: SparkSession, root: str) -> DataFrame:
    """Gold averages written with one sub-folder per sport.

    The folders are keyed by a copy of the sport column, while ``sport``
    itself stays in the files: partition values read back through folder
    names lose the empty text (it becomes NULL) and may be re-typed, the
    stored column does not. Readers of one sport filter on
    ``sport_folder`` and scan only its folder.
    """
    results, bio = silver_tables(spark, root)
    path = _gold_zone(spark, "gold-by-sport").gold(GOLD_TABLE)
    gold = average_by(results, bio).withColumn("sport_folder", F.col("sport"))
    # One shuffle on sport so each sport folder gets one file per writer task.
    write_zone(gold.repartition("sport_folder"), path, partition_by=("sport_folder",))
    return read_zone(spark, path).select("sport", "medal", "sex", "country_noc", "avg_height", "avg_weight", "timestamp")


def gold_avg_stats_null_keys_apart(spark: SparkSession, root: str) -> DataFrame:
    """Gold averages with NULL kept as NULL: NULL ids join nothing, NULL keys form groups."""
    results, bio = silver_tables(spark, root, null_token=None)
    return average_by(results, bio)


def gold_avg_stats_raw_measures(spark: SparkSession, root: str) -> DataFrame:
    """Gold averages with height and weight read as landed, not cleaned."""
    results, bio = silver_tables(spark, root, bio_exclude=("height", "weight"))
    return average_by(results, bio)


def gold_avg_stats_with_bad_counts(spark: SparkSession, root: str) -> DataFrame:
    """Gold averages plus pair counts, read counts and counts of unreadable values."""
    results, bio = silver_tables(spark, root)
    out = average_by(results, bio, with_counts=True)
    return out.select(
        "sport", "medal", "sex", "country_noc", F.col("pairs").cast("bigint").alias("pairs"),
        F.col("height_read").cast("bigint").alias("height_read"), F.col("height_bad").cast("bigint").alias("height_bad"),
        F.col("weight_read").cast("bigint").alias("weight_read"), F.col("weight_bad").cast("bigint").alias("weight_bad"),
        "avg_height", "avg_weight", "timestamp",
    )


def gold_avg_stats_event_country(spark: SparkSession, root: str) -> DataFrame:
    """Gold averages grouped by the country code of the result row."""
    results, bio = silver_tables(spark, root)
    out = average_by(results, bio, result_keys={"sport": "sport", "medal": "medal", "country_noc": "country_noc"}, bio_keys={"sex": "sex"})
    return out.select("sport", "medal", "sex", "country_noc", "avg_height", "avg_weight", "timestamp")


def _with_athletes(results: DataFrame, bio: DataFrame, result_keys: dict, bio_keys: dict, keys: list[str]) -> DataFrame:
    reduced = reduce_pairs(results, bio, result_keys, bio_keys)
    return reduced.groupBy(*keys).agg(
        F.sum("pairs").cast("bigint").alias("pairs"),
        F.count_distinct("athlete_id").alias("athletes"),
        F.try_divide(F.sum("height_sum"), F.sum("height_read")).alias("avg_height"),
        F.try_divide(F.sum("weight_sum"), F.sum("weight_read")).alias("avg_weight"),
    )


def avg_by_sport_medal(spark: SparkSession, root: str) -> DataFrame:
    """Averages per sport and medal with pair and athlete counts."""
    results, bio = silver_tables(spark, root)
    return _with_athletes(results, bio, {"sport": "sport", "medal": "medal"}, {}, ["sport", "medal"])


def avg_by_country_sex(spark: SparkSession, root: str) -> DataFrame:
    """Averages per bio country code and sex with pair and athlete counts."""
    results, bio = silver_tables(spark, root)
    return _with_athletes(results, bio, {}, {"country_noc": "country_noc", "sex": "sex"}, ["country_noc", "sex"])


def rollup_avg_stats(spark: SparkSession, root: str) -> DataFrame:
    """Gold averages with subtotals at every level down to a grand total."""
    results, bio = silver_tables(spark, root)
    return rollup_average(results, bio)


def approx_height_quantiles_by_sport_sex(spark: SparkSession, root: str) -> DataFrame:
    """Median and 90th percentile of height per sport and sex over pairs.

    Computed exactly from per-value weights, which also meets any
    approximation bound: each pair is one value, weighted by its
    multiplicity in the join.
    """
    results, bio = silver_tables(spark, root)
    r = results.groupBy("athlete_id", "sport").agg(F.count(F.lit(1)).alias("_n_r"))
    b = bio.select("athlete_id", "sex", as_double(F.col("height")).alias("h")).where(F.col("h").isNotNull())
    b = b.groupBy("athlete_id", "sex", "h").agg(F.count(F.lit(1)).alias("_n_b"))
    weighted = r.join(b, "athlete_id").select("sport", "sex", "h", (F.col("_n_r") * F.col("_n_b")).alias("w"))
    return weighted_quantiles(weighted, ["sport", "sex"], "h", "w", {"p50": 0.5, "p90": 0.9})


def enrich_results_with_bio(spark: SparkSession, root: str) -> DataFrame:
    """The gold join itself, every pair, written to a silver enriched folder."""
    results, bio = silver_tables(spark, root)
    path = _gold_zone(spark, "enriched").silver("athlete_event_results_enriched")
    write_zone(pair_join(results, bio), path)
    return read_zone(spark, path)


# ------------------------------------------------------------- join audits

def results_without_bio(spark: SparkSession, root: str) -> DataFrame:
    """Silver result rows whose id has no silver bio row (lost by the inner join).

    A row is lost by its id alone, so repeats are dropped last, from the few
    rows that are left. The ids are hashed, which spares sorting the results.
    """
    results = clean_columns(bronze_results(spark, root))
    ids = clean_columns(bronze_bio(spark, root).select("athlete_id")).distinct()
    lost = results.join(ids.hint("shuffle_hash"), "athlete_id", "left_anti")
    return distinct_rows(lost.select(*results.columns))


def bio_duplicate_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids that still occur in more than one silver bio row."""
    _, bio = silver_tables(spark, root)
    return (
        bio.groupBy("athlete_id")
        .agg(F.count(F.lit(1)).alias("silver_rows"), F.count_distinct("height").alias("distinct_heights"))
        .where(F.col("silver_rows") > 1)
    )


def bio_conflicting_versions(spark: SparkSession, root: str) -> DataFrame:
    """Values of sex, birth and bio country code for ids whose silver bio rows disagree on them.

    One row per (athlete_id, field, value) with the silver rows carrying
    it, for every field that holds more than one value for the id; such
    ids split into several gold groups, so the dimension wants fixing
    first. The three fields are stacked into (field, value) rows and
    counted, so a hot id costs one row per distinct value, and the window
    that counts an id's values sees those rows only.
    """
    from pyspark.sql import Window

    _, bio = silver_tables(spark, root)
    fields = ("sex", "born", "country_noc")
    stacked = bio.select("athlete_id", F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value")) for f in fields])).alias("v"))
    counts = stacked.groupBy("athlete_id", "v.field", "v.value").agg(F.count(F.lit(1)).alias("silver_rows"))
    versions = F.count(F.lit(1)).over(Window.partitionBy("athlete_id", "field"))
    return counts.withColumn("versions", versions).where(F.col("versions") > 1)


def join_key_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Per id in both silver tables: result rows, bio rows and the pairs they make."""
    results, bio = silver_tables(spark, root)
    r = results.groupBy("athlete_id").agg(F.count(F.lit(1)).alias("result_rows"))
    b = bio.groupBy("athlete_id").agg(F.count(F.lit(1)).alias("bio_rows"))
    return r.join(b, "athlete_id").select("athlete_id", "result_rows", "bio_rows", (F.col("result_rows") * F.col("bio_rows")).alias("pairs"))


def country_code_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Athletes whose result rows carry another country code than their bio rows."""
    results, bio = silver_tables(spark, root)
    r = results.groupBy("athlete_id", F.col("country_noc").alias("result_country_noc")).agg(F.count(F.lit(1)).alias("_n_r"))
    b = bio.groupBy("athlete_id", F.col("country_noc").alias("bio_country_noc")).agg(F.count(F.lit(1)).alias("_n_b"))
    joined = r.join(b, "athlete_id").where(F.col("result_country_noc") != F.col("bio_country_noc"))
    return joined.select("athlete_id", "result_country_noc", "bio_country_noc", (F.col("_n_r") * F.col("_n_b")).alias("pairs"))


def silver_row_accounting(spark: SparkSession, root: str) -> DataFrame:
    """Per bronze table: rows, raw distinct rows, silver rows, rows merged by cleaning."""
    parts = []
    for name, df in ((BIO, bronze_bio(spark, root)), (RESULTS, bronze_results(spark, root))):
        # One scan: rows per raw row, then per cleaned row, then totals.
        raw = clean_columns(df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_rows")))
        cleaned = raw.groupBy(*df.columns).agg(F.sum("_rows").alias("_rows"), F.count(F.lit(1)).alias("_raw"))
        total = cleaned.agg(
            F.coalesce(F.sum("_rows"), F.lit(0)).alias("bronze_rows"), F.coalesce(F.sum("_raw"), F.lit(0)).alias("raw_distinct_rows"),
            F.count(F.lit(1)).alias("silver_rows"),
        )
        parts.append(total.select(F.lit(name).alias("table_name"), "*", (F.col("raw_distinct_rows") - F.col("silver_rows")).alias("merged_by_cleaning")))
    return parts[0].unionByName(parts[1])


def measure_parse_report(spark: SparkSession, root: str) -> DataFrame:
    """For bio height and weight: values that read as numbers before and after cleaning."""
    from podium.functions.text import clean_text

    bio = bronze_bio(spark, root)
    stacked = bio.select(F.explode(F.array(
        F.struct(F.lit("height").alias("column_name"), F.col("height").alias("v")),
        F.struct(F.lit("weight").alias("column_name"), F.col("weight").alias("v")),
    )).alias("s")).select("s.column_name", "s.v")
    raw = as_double(F.col("v"))
    cleaned = as_double(clean_text(F.col("v"), null_token=None))
    present = F.col("v").isNotNull()
    return stacked.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("v").isNull()).alias("null_values"),
        F.count_if(present & raw.isNotNull()).alias("numeric_raw"),
        F.count_if(present & cleaned.isNotNull()).alias("numeric_clean"),
        F.count_if(present & raw.isNotNull() & cleaned.isNotNull() & ~raw.eqNullSafe(cleaned)).alias("changed_value"),
        F.count_if(present & raw.isNull() & cleaned.isNotNull()).alias("gained_by_clean"),
        F.count_if(present & raw.isNotNull() & cleaned.isNull()).alias("lost_by_clean"),
    )


def gold_avg_stats_by_edition(spark: SparkSession, root: str) -> DataFrame:
    """Gold averages split further by games edition, for trends over time."""
    results, bio = silver_tables(spark, root)
    out = average_by(results, bio, result_keys={"edition": "edition", "sport": "sport", "medal": "medal"})
    return out.select("edition", "sport", "medal", "sex", "country_noc", "avg_height", "avg_weight", "timestamp")
