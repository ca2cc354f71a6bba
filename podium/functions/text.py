"""Silver text cleaning as native column expressions."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import CharType, StringType, VarcharType

from podium.functions.rows import distinct_rows

# Characters the silver cleaning keeps: ASCII letters and digits, comma,
# full stop, apostrophe, double quote and the plain space U+0020.
KEPT_CHARACTERS = "a-zA-Z0-9,.'\" "
# The same characters one by one: Java looks these up in a table, but compares a character with ranges in turn.
_KEPT_ONE_BY_ONE = f"{string.ascii_letters}{string.digits},.'\" "
KEPT_RUN = f"[{_KEPT_ONE_BY_ONE}]+"
ALL_KEPT = f"^[{_KEPT_ONE_BY_ONE}]*\\z"

# The text a NULL becomes under the silver cleaning.
NULL_TOKEN = "None"


def clean_text(col: Column | str, null_token: str | None = NULL_TOKEN) -> Column:
    """Delete every character outside ``KEPT_CHARACTERS``.

    Values made only of kept characters pass after one match; others have
    their runs of kept characters extracted and joined, which is several
    times faster than replacing the complement class character by
    character. A NULL becomes ``null_token``; ``null_token=None`` keeps NULL.
    Nothing is trimmed, case-folded or transliterated.
    """
    c = F.col(col) if isinstance(col, str) else col
    extracted = F.array_join(F.regexp_extract_all(c, F.lit(KEPT_RUN), 0), "")
    cleaned = F.when(c.rlike(ALL_KEPT), c).otherwise(extracted)
    if null_token is None:
        return cleaned
    return F.coalesce(cleaned, F.lit(null_token))


def is_text(data_type) -> bool:
    """True for plain string columns (not char/varchar)."""
    return isinstance(data_type, StringType) and not isinstance(data_type, (CharType, VarcharType))


def map_string_columns(
    df: DataFrame,
    fn: Callable[[Column], Column],
    exclude: Iterable[str] = (),
) -> DataFrame:
    """Rewrite every text column with ``fn`` in one projection.

    Other columns and the column order stay as they are; names in
    ``exclude`` are left untouched. ``fn`` may be any column function,
    a user's UDF included.
    """
    skip = set(exclude)
    cols = []
    for field in df.schema.fields:
        ref = F.col(f"`{field.name}`")
        if field.name not in skip and is_text(field.dataType):
            cols.append(fn(ref).alias(field.name))
        else:
            cols.append(ref)
    return df.select(*cols)


def clean_columns(df: DataFrame, null_token: str | None = NULL_TOKEN, exclude: Iterable[str] = ()) -> DataFrame:
    """Apply :func:`clean_text` to every text column, row for row."""
    return map_string_columns(df, lambda c: clean_text(c, null_token), exclude)


def silver(df: DataFrame, null_token: str | None = NULL_TOKEN, exclude: Iterable[str] = ()) -> DataFrame:
    """The silver step: clean the text columns, then keep each distinct row once.

    The distinct runs on cleaned values, so rows that differ only in
    deleted characters merge.
    """
    return distinct_rows(clean_columns(df, null_token, exclude))


def truncate_cell(col: Column, width: int = 20) -> Column:
    """Cut a cell longer than ``width`` to its first ``width - 3`` characters plus '...'."""
    return F.when(F.length(col) > width, F.concat(F.substring(col, 1, width - 3), F.lit("..."))).otherwise(col)
