"""Jobs that learn from the lake: imputed gold averages and a medal-chance model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions import parsing as P
from podium.functions.rows import distinct_rows
from podium.operators.gold import reduce_pairs
from podium.operators.impute import fill_missing, plausible
from podium.plans.lake import silver_tables
from podium.plans.tables import bronze_bio, bronze_results
from podium.session import shared_dir


def main_sport(results: DataFrame) -> DataFrame:
    """Each athlete id's sport with most result rows (ties to the greater name)."""
    per = results.groupBy("athlete_id", "sport").agg(F.count(F.lit(1)).alias("_n"))
    return per.groupBy("athlete_id").agg(F.max_by("sport", F.struct("_n", "sport")).alias("sport"))


def imputed_bio(results: DataFrame, bio: DataFrame) -> DataFrame:
    """Silver bio with numeric height and weight, missing and impossible ones predicted.

    The model takes spellings of one sex or country code as one; the rows keep theirs.
    """
    shared_dir(bio.sparkSession)
    # Both models and both fills read these rows, so they are computed once.
    typed = bio.join(main_sport(results), "athlete_id", "left").select(
        "athlete_id", F.col("sex").alias("stored_sex"), F.col("country_noc").alias("stored_noc"),
        F.coalesce(P.sex_of("sex"), F.lit("None")).alias("sex"), F.coalesce(P.country_code("country_noc"), F.lit("None")).alias("country_noc"),
        F.coalesce("sport", F.lit("None")).alias("sport"),
        *(plausible(P.as_double(F.col(m)), m).alias(m) for m in ("height", "weight")),
    ).checkpoint()
    with_h = fill_missing(typed, "height", "weight")
    filled = fill_missing(with_h, "weight", "height", fit_on=typed).drop("sex", "country_noc")
    return filled.withColumnsRenamed({"stored_sex": "sex", "stored_noc": "country_noc"})


def impute_missing_measures(spark: SparkSession, root: str) -> DataFrame:
    """Gold averages after filling missing heights and weights, with counts of filled pairs."""
    results, bio = silver_tables(spark, root)
    shared_dir(spark)
    results = results.select("athlete_id", "sport", "medal").checkpoint()
    filled = imputed_bio(results, bio).select(
        "athlete_id", "sex", "country_noc",
        F.col("height_filled").alias("height"), F.col("weight_filled").alias("weight"),
        F.col("height_imputed").cast("int").alias("height_imputed"), F.col("weight_imputed").cast("int").alias("weight_imputed"),
    )
    reduced = reduce_pairs(
        results, filled, {"sport": "sport", "medal": "medal"}, {"sex": "sex", "country_noc": "country_noc"},
        measures=("height", "weight", "height_imputed", "weight_imputed"), reader=lambda c: c,
    )
    return reduced.groupBy("sport", "medal", "sex", "country_noc").agg(
        F.try_divide(F.sum("height_sum"), F.sum("height_read")).alias("avg_height"),
        F.try_divide(F.sum("weight_sum"), F.sum("weight_read")).alias("avg_weight"),
        F.sum("height_imputed_sum").cast("bigint").alias("imputed_height_pairs"),
        F.sum("weight_imputed_sum").cast("bigint").alias("imputed_weight_pairs"),
        F.sum("pairs").cast("bigint").alias("pairs"),
    ).withColumn("timestamp", F.current_timestamp())


def medal_entries(spark: SparkSession, root: str) -> DataFrame:
    """Distinct result rows with the athlete's features and a medal label.

    Bio rows repeated per id are reduced to one per id by a deterministic
    aggregate, so the join adds no rows.
    """
    bio = bronze_bio(spark, root).select(
        P.athlete_id("athlete_id").alias("aid"), P.sex_of("sex").alias("sex"), P.first_year("born").alias("born_year"),
        P.as_double(P.strip_spaces("height")).alias("height"), P.as_double(P.strip_spaces("weight")).alias("weight"),
    ).where(F.col("aid").isNotNull())
    one = bio.groupBy("aid").agg(F.max_by(F.struct("sex", "born_year", "height", "weight"), F.struct("born_year", "height", "weight", "sex")).alias("b")).select("aid", "b.*")
    rows = distinct_rows(bronze_results(spark, root)).select(
        P.athlete_id("athlete_id").alias("aid"), P.sport_name("sport").alias("sport"), P.country_code("country_noc").alias("noc"),
        P.first_year("edition").alias("games_year"), P.medal("medal").isNotNull().cast("double").alias("label"),
    ).where(F.col("aid").isNotNull())
    joined = rows.join(one, "aid")
    return joined.select(
        "aid", "label",
        F.coalesce("sex", F.lit("unknown")).alias("sex"), F.coalesce("sport", F.lit("unknown")).alias("sport"), F.coalesce("noc", F.lit("unknown")).alias("noc"),
        F.when((F.col("games_year") - F.col("born_year")).between(10, 80), (F.col("games_year") - F.col("born_year")).cast("double")).alias("age"),
        F.when(F.col("height").between(100, 250), F.col("height")).alias("height"),
        F.when(F.col("weight").between(20, 250), F.col("weight")).alias("weight"),
    )


def medal_chance_model(spark: SparkSession, root: str) -> DataFrame:
    """How well a model of winning a medal is calibrated on athletes it never saw."""
    return medal_calibration(medal_entries(spark, root))


def medal_calibration(entries: DataFrame, holdout_share: int = 5) -> DataFrame:
    """Logistic regression of winning a medal over :func:`medal_entries` rows; calibration of held-out athletes' entries.

    Athletes, not entries, are split, so held-out rows belong to athletes
    the model never saw. Output: per predicted-probability tenth, entries,
    mean prediction and observed medal rate, with the held-out AUC.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    from pyspark import StorageLevel

    # Every fit pass (indexers, imputer, each optimiser step) reads the
    # entries; they are computed once and kept, spilling to disk if large.
    entries = entries.persist(StorageLevel.MEMORY_AND_DISK)
    held = (F.abs(F.xxhash64("aid")) % holdout_share) == 0
    train, test = entries.where(~held), entries.where(held)
    cats = ["sex", "sport", "noc"]
    nums = ["age", "height", "weight"]
    stages = [
        StringIndexer(inputCols=cats, outputCols=[f"{c}_i" for c in cats], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{c}_i" for c in cats], outputCols=[f"{c}_v" for c in cats], handleInvalid="keep"),
        Imputer(inputCols=nums, outputCols=[f"{c}_f" for c in nums]),
        VectorAssembler(inputCols=[f"{c}_v" for c in cats] + [f"{c}_f" for c in nums], outputCol="features"),
        LogisticRegression(labelCol="label", featuresCol="features", maxIter=50, regParam=0.01),
    ]
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(test).select("label", "rawPrediction", vector_to_array("probability")[1].alias("p"))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction", metricName="areaUnderROC").evaluate(scored)
    bins = scored.groupBy(F.least(F.floor(F.col("p") * 10), F.lit(9)).cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("entries"), F.avg("p").alias("mean_predicted"), F.avg("label").alias("observed_rate")
    )
    shared_dir(entries.sparkSession)
    out = bins.withColumn("heldout_auc", F.lit(auc)).checkpoint()
    entries.unpersist()
    return out
