"""Tables stored so that a filter on any one of several columns skips most files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.session import run_dir

#: Each column is cut into 2 ** BITS steps of about equal rows.
BITS = 6


def along_curve(df: DataFrame, columns: Sequence[str], parts: int) -> DataFrame:
    """``df`` in ``parts`` partitions of about equal size, cut from a Z-order curve over ``columns``.

    The curve takes one bit of each column's step in turn, so a partition
    spans a narrow range in every column. Rows of one place on the curve are
    split by a hash of their content, which a repeated task gives again; only
    equal rows stay together. NULL comes first. ``columns`` should have few
    enough distinct values for one task to put them in order. Their steps are
    written to a table first: its size is known, so Spark broadcasts a small
    one at once, where it would otherwise sort all rows for the join.
    """
    spark, names = df.sparkSession, df.columns
    table = rows = df.toDF(*(f"c{i}" for i in range(len(names))))
    own, curve = rows.columns, F.lit(0).cast("long")
    for i, c in enumerate(columns):
        value = own[names.index(c)]
        counts = table.groupBy(F.col(value).alias(f"v{i}")).agg(F.count(F.lit(1)).alias("n"))
        until, whole = Window.orderBy(f"v{i}"), Window.partitionBy()
        middle = (F.sum("n").over(until) - F.col("n") / 2) / F.sum("n").over(whole)
        path = run_dir(spark, "curve-steps")
        counts.select(f"v{i}", F.floor(middle * (1 << BITS)).alias(f"s{i}")).write.parquet(path)
        rows = rows.join(spark.read.parquet(path), F.col(value).eqNullSafe(F.col(f"v{i}")), "left")
        for bit in range(BITS):
            place = bit * len(columns) + len(columns) - 1 - i
            curve += F.shiftleft(F.shiftright(f"s{i}", bit).bitwiseAND(F.lit(1)), place)
    return rows.select(*own, curve.alias("z")).repartitionByRange(parts, "z", F.xxhash64(*own)).select(*own).toDF(*names)


def files_read(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column and value of a stored table: its rows, and how many files have a range of values that encloses it.

    Ranges are kept per file and column, as Parquet readers skip by them.
    """
    tagged = table.select(*(F.col(f"`{c}`") for c in columns), F.col("_metadata.file_path").alias("_file"))
    out, total = None, tagged.agg(F.count_distinct("_file").alias("parts_total"))
    for c in columns:
        value = F.col(f"`{c}`")
        ranges = tagged.groupBy("_file").agg(F.min(value).alias("lo"), F.max(value).alias("hi"))
        counts = tagged.where(value.isNotNull()).groupBy(value.alias("v")).agg(F.count(F.lit(1)).alias("row_count"))
        # One row a value against one row a file, both without the table's rows.
        found = counts.join(ranges, F.col("v").between(F.col("lo"), F.col("hi"))).groupBy("v", "row_count").agg(F.count(F.lit(1)).alias("parts_read"))
        found = found.select(F.lit(c).alias("filter_column"), F.col("v").cast("string").alias("filter_value"), "row_count", "parts_read")
        out = found if out is None else out.unionByName(found)
    return out.join(F.broadcast(total))
