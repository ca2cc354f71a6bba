"""Averages of bio measures over the results x bio join, without materialising pairs.

Every result row pairs with every bio row of equal id, so a group's mean
over pairs equals ``sum(n_r * sum_b) / sum(n_r * count_b)`` where ``n_r``
counts the result rows of an id in the group and ``sum_b``/``count_b``
summarise the id's bio rows. Both sides are therefore reduced per id
before the join: a hot athlete or a many-to-many key (such as the text
'None') shrinks to a handful of rows and the join never emits the
product of its pairs. The answer is the same as averaging the
materialised join.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.functions.parsing import as_double
from podium.functions.text import NULL_TOKEN

GOLD_KEYS = ("sport", "medal", "sex", "country_noc")
MEASURES = ("height", "weight")
#: Pairs of an id are dealt out in one piece for every so many of its bio rows.
PIECE = 50


def _ref(name: str) -> Column:
    return F.col(f"`{name}`")


def reduce_pairs(
    results: DataFrame,
    bio: DataFrame,
    result_keys: Mapping[str, str],
    bio_keys: Mapping[str, str],
    measures: Sequence[str] = MEASURES,
    on: str = "athlete_id",
    reader: Callable[[Column], Column] = as_double,
    bad_token: str | None = None,
) -> DataFrame:
    """Per (id, result keys, bio keys): the weights and sums the pair averages need.

    ``result_keys`` / ``bio_keys`` map output names to columns of each side.
    Output columns: the id, every key, ``pairs`` and, per measure ``m``,
    ``m_sum``, ``m_read`` (pairs whose value reads) and, when ``bad_token``
    is given, ``m_bad`` (pairs whose value is present, not ``bad_token``
    and does not read).
    """
    r = results.groupBy(_ref(on).alias("_id"), *[_ref(c).alias(k) for k, c in result_keys.items()]).agg(
        F.count(F.lit(1)).alias("_n_r")
    )
    bio_aggs = [F.count(F.lit(1)).alias("_n_b")]
    for m in measures:
        value = reader(_ref(m))
        bio_aggs += [F.sum(value).alias(f"_{m}_sum"), F.count(value).alias(f"_{m}_read")]
        if bad_token is not None:
            bad = _ref(m).isNotNull() & (_ref(m) != bad_token) & value.isNull()
            bio_aggs.append(F.count_if(bad).alias(f"_{m}_bad"))
    b = bio.groupBy(_ref(on).alias("_id"), *[_ref(c).alias(k) for k, c in bio_keys.items()]).agg(*bio_aggs)
    joined = r.join(b, "_id")
    n_r = F.col("_n_r")
    cols = [F.col("_id").alias(on), *[F.col(k) for k in result_keys], *[F.col(k) for k in bio_keys]]
    cols.append((n_r * F.col("_n_b")).alias("pairs"))
    for m in measures:
        cols += [(n_r * F.col(f"_{m}_sum")).alias(f"{m}_sum"), (n_r * F.col(f"_{m}_read")).alias(f"{m}_read")]
        if bad_token is not None:
            cols.append((n_r * F.col(f"_{m}_bad")).alias(f"{m}_bad"))
    return joined.select(*cols)


def mean_of(measure: str) -> Column:
    """Mean over pairs from reduced sums: NULL when no value was read."""
    return F.try_divide(F.sum(f"{measure}_sum"), F.sum(f"{measure}_read"))


def average_by(
    results: DataFrame,
    bio: DataFrame,
    result_keys: Mapping[str, str] | None = None,
    bio_keys: Mapping[str, str] | None = None,
    measures: Sequence[str] = MEASURES,
    on: str = "athlete_id",
    reader: Callable[[Column], Column] = as_double,
    stamp: str | None = "timestamp",
    with_counts: bool = False,
) -> DataFrame:
    """Mean of each bio measure per group of (result keys, bio keys) over joined pairs.

    Defaults give the gold table: sport and medal from results, sex and
    country code from bio, ``avg_height`` and ``avg_weight``, and a job
    time stamp shared by all rows. ``with_counts`` adds ``pairs`` and per
    measure ``<m>_read`` and ``<m>_bad`` (present, not the NULL token,
    not a number).
    """
    result_keys = dict(result_keys or {"sport": "sport", "medal": "medal"})
    bio_keys = dict(bio_keys or {"sex": "sex", "country_noc": "country_noc"})
    reduced = reduce_pairs(
        results, bio, result_keys, bio_keys, measures, on, reader, NULL_TOKEN if with_counts else None
    )
    keys = [*result_keys, *bio_keys]
    aggs = []
    if with_counts:
        aggs.append(F.sum("pairs").alias("pairs"))
        for m in measures:
            aggs += [F.sum(f"{m}_read").alias(f"{m}_read"), F.sum(f"{m}_bad").alias(f"{m}_bad")]
    aggs += [mean_of(m).alias(f"avg_{m}") for m in measures]
    out = reduced.groupBy(*keys).agg(*aggs)
    if stamp:
        out = out.withColumn(stamp, F.current_timestamp())
    return out


def rollup_average(
    results: DataFrame,
    bio: DataFrame,
    measures: Sequence[str] = MEASURES,
    on: str = "athlete_id",
    reader: Callable[[Column], Column] = as_double,
) -> DataFrame:
    """Gold averages with subtotals from (sport, medal, sex, country_noc) down to a grand total.

    ``level`` is the number of keys kept; rolled-up keys are NULL.
    """
    reduced = reduce_pairs(results, bio, {"sport": "sport", "medal": "medal"}, {"sex": "sex", "country_noc": "country_noc"}, measures, on, reader)
    keys = list(GOLD_KEYS)
    level = F.lit(len(keys)) - sum(F.grouping(k) for k in keys)
    return reduced.rollup(*keys).agg(
        level.cast("int").alias("level"), *[mean_of(m).alias(f"avg_{m}") for m in measures]
    )


def pair_join(results: DataFrame, bio: DataFrame, on: str = "athlete_id", prefix: str = "bio_") -> DataFrame:
    """Every result row with each bio row of equal id; bio columns prefixed.

    This materialises the pairs. An id with many bio rows, such as the text
    'None', has the square of its rows as pairs though its rows are few. Its
    results are dealt into pieces that each meet all its bio rows, so that
    many tasks share its pairs.
    """
    names, key = results.columns, f"`{on}`"
    # At most one id for every PIECE bio rows.
    many = bio.groupBy(F.col(key).alias("_many_id")).agg(F.ceil(F.count(F.lit(1)) / PIECE).cast("int").alias("_pieces")).where("_pieces > 1")

    def pieces(side: DataFrame, id_column: str) -> DataFrame:
        return side.join(F.broadcast(many), F.col(id_column) == F.col("_many_id"), "left").withColumn("_pieces", F.coalesce("_pieces", F.lit(1))).drop("_many_id")

    bio_cols = [F.col(f"`{c}`").alias(f"{prefix}{c}") for c in bio.columns if c != on]
    b = pieces(bio.select(F.col(key).alias("_bio_id"), *bio_cols), "_bio_id")
    b = b.withColumn("_bio_piece", F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1))).drop("_pieces")
    r = pieces(results, key).withColumn("_piece", F.pmod(F.xxhash64(*(_ref(c) for c in names)), F.col("_pieces")).cast("int"))
    joined = r.join(b, (F.col(key) == F.col("_bio_id")) & (F.col("_piece") == F.col("_bio_piece")))
    return joined.select(*map(_ref, names), *(_ref(f"{prefix}{c}") for c in bio.columns if c != on))


def weighted_quantiles(values: DataFrame, keys: Sequence[str], value: str, weight: str, quantiles: Mapping[str, float]) -> DataFrame:
    """Exact q-quantiles of a weighted multiset per group.

    The q-quantile of n sorted values is the value at position ceil(q*n).
    ``values`` holds (keys, value, weight); weights of equal values are
    summed first, so the window per group runs over distinct values only.
    Output: keys, ``n`` and one column per quantile name.
    """
    from pyspark.sql import Window

    dist = values.groupBy(*keys, value).agg(F.sum(weight).alias("_w"))
    order = Window.partitionBy(*keys).orderBy(value)
    whole = Window.partitionBy(*keys)
    ranked = dist.select(
        *keys,
        value,
        F.sum("_w").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_cum"),
        (F.sum("_w").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_w")).alias("_before"),
        F.sum("_w").over(whole).alias("n"),
    )
    aggs = []
    for name, q in quantiles.items():
        pos = F.greatest(F.ceil(F.lit(str(q)).cast("decimal(12,6)") * F.col("n")), F.lit(1))
        hit = (F.col("_before") < pos) & (F.col("_cum") >= pos)
        aggs.append(F.max(F.when(hit, F.col(value))).alias(name))
    return ranked.groupBy(*keys).agg(F.max("n").cast("bigint").alias("n"), *aggs)
