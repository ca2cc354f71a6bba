"""Whole rows of a table compared with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame) -> DataFrame:
    """Each distinct row of ``df`` once.

    Rows are dealt out by their content before they are compared. If the tasks
    that read them compared them first, each would hold all different rows of
    its part of a file, which can unpack to many times the size of that part.
    """
    return df.repartition(*(F.col(f"`{c}`") for c in df.columns)).dropDuplicates()
