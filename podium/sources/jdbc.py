"""Range-partitioned JDBC reads and the range rule behind them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    lower_bound: int = 1,
    upper_bound: int = 1_000_000,
    num_partitions: int = 10,
    **properties: str,
) -> DataFrame:
    """Read a table in ``num_partitions`` parallel id ranges.

    The bounds only set the stride: no row is filtered. NULL ids and ids
    below the first range go to range 0, ids beyond the last stride to the
    last range. The schema comes from the database catalogue.
    """
    return (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(lower_bound))
        .option("upperBound", str(upper_bound))
        .option("numPartitions", str(num_partitions))
        .options(**properties)
        .load()
    )


def observed_bounds(spark: SparkSession, url: str, table: str, column: str, **properties: str) -> tuple[int, int]:
    """Least and greatest value of ``column``, computed by the database.

    Passing these as bounds spreads rows evenly when ids leave the
    default range; only the two numbers reach the driver.
    """
    query = f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}"
    row = spark.read.format("jdbc").option("url", url).option("query", query).options(**properties).load().first()
    return int(row["lo"]), int(row["hi"])


def range_index(col: Column, lower_bound: int = 1, upper_bound: int = 1_000_000, num_partitions: int = 10) -> Column:
    """The range a range-partitioned read assigns each id to.

    stride s = (upper - lower) // n; range 0 holds ids below lower + s and
    NULL ids; range i holds [lower + i*s, lower + (i+1)*s); the last range
    holds everything from lower + (n-1)*s up.
    """
    stride = (upper_bound - lower_bound) // num_partitions
    raw = F.floor((col - F.lit(lower_bound)) / F.lit(stride))
    return F.when(col.isNull(), F.lit(0)).otherwise(F.least(F.greatest(raw, F.lit(0)), F.lit(num_partitions - 1))).cast("int")
