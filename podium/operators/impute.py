"""Filling missing height and weight from sex, sport, country and the other measure.

The model is fitted with aggregates only, on plausible values (height
100-250 cm, weight 20-250 kg): per sex a least-squares line of one
measure on the other, plus the mean residual of the athlete's (sport,
sex) group. Without the other measure the prediction falls back to the
mean of (sport, sex, country), then (sport, sex), then sex, then all.
Every table the model joins is one row per group, and present values
are never changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PLAUSIBLE = {"height": (100.0, 250.0), "weight": (20.0, 250.0)}


def plausible(col: Column, measure: str) -> Column:
    """A height or weight that a person can have; any other value gives NULL."""
    lo, hi = PLAUSIBLE[measure]
    return F.when(col.between(lo, hi) & ~F.isnan(col), col)


def fill_missing(athletes: DataFrame, target: str, other: str, fit_on: DataFrame | None = None) -> DataFrame:
    """``athletes`` (sex, sport, country_noc, height, weight as doubles) with ``<target>_filled`` and ``<target>_imputed``.

    The model is fitted on ``fit_on`` (default: ``athletes`` itself), so a
    second measure can be filled from the same input rows without fitting
    on the output of the first.

    One rollup over (sex, sport, country) reads the rows once and gives
    every level the model needs: the group means, the per-sex line, and
    the means of both measures over complete pairs, from which each
    (sport, sex) mean residual follows without a second pass.
    """
    y, x = plausible(F.col(target), target), plausible(F.col(other), other)
    fit = (athletes if fit_on is None else fit_on).select("sex", "sport", "country_noc", y.alias("_y"), x.alias("_x"))
    both = F.col("_x").isNotNull() & F.col("_y").isNotNull()
    levels = fit.rollup("sex", "sport", "country_noc").agg(
        F.grouping_id().alias("_g"),
        F.try_divide(F.sum("_y"), F.count("_y")).alias("_m"),
        F.try_divide(F.sum(F.when(both, F.col("_x"))), F.count(F.when(both, 1))).alias("_mx"),
        F.try_divide(F.sum(F.when(both, F.col("_y"))), F.count(F.when(both, 1))).alias("_my"),
        F.regr_slope("_y", "_x").alias("_b"),
        F.regr_intercept("_y", "_x").alias("_a"),
    )
    # grouping_id bits mark rolled-up keys: 0 = (sex, sport, country), 1 = (sex, sport), 3 = (sex), 7 = all.
    m3 = levels.where(F.col("_g") == 0).select("sex", "sport", "country_noc", F.col("_m").alias("_m3"))
    per_sex = levels.where(F.col("_g") == 3).select("sex", "_a", "_b", F.col("_m").alias("_m1"))
    m2 = levels.where(F.col("_g") == 1).select("sex", "sport", "_m", "_mx", "_my").join(per_sex.drop("_m1"), "sex").select(
        "sport", "sex", F.col("_m").alias("_m2"), (F.col("_my") - (F.col("_a") + F.col("_b") * F.col("_mx"))).alias("_r")
    )
    m0 = levels.where(F.col("_g") == 7).select(F.lit(1).alias("_k"), F.col("_m").alias("_m0"))
    joined = (
        athletes.join(per_sex, "sex", "left").join(m2, ["sport", "sex"], "left").join(m3, ["sport", "sex", "country_noc"], "left")
        .withColumn("_k", F.lit(1)).join(F.broadcast(m0), "_k", "left")
    )
    by_line = F.when(x.isNotNull() & F.col("_b").isNotNull(), F.col("_a") + F.col("_b") * x + F.coalesce(F.col("_r"), F.lit(0.0)))
    guess = F.coalesce(by_line, F.col("_m3"), F.col("_m2"), F.col("_m1"), F.col("_m0"))
    # A line may lead out of the plausible range; greatest and least skip a NULL.
    guess = F.when(guess.isNotNull(), F.greatest(F.lit(PLAUSIBLE[target][0]), F.least(F.lit(PLAUSIBLE[target][1]), guess)))
    missing = F.col(target).isNull()
    out = joined.withColumn(f"{target}_filled", F.when(missing, guess).otherwise(F.col(target))).withColumn(f"{target}_imputed", missing & guess.isNotNull())
    return out.drop("_a", "_b", "_r", "_m3", "_m2", "_m1", "_m0", "_k")
