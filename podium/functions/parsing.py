"""Readings of the dirty text fields: ids, medals, codes, years, numbers, times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Medal names, in the order medal tables rank them.
MEDALS = ("gold", "silver", "bronze")

INTEGER_TEXT = r"^[+-]?[0-9]+$"
# A decimal or exponent number, optionally signed, or an infinity / NaN word:
# the forms a SQL cast of text to double accepts.
NUMBER_TEXT = r"^\s*[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|[iI][nN][fF]([iI][nN][iI][tT][yY])?|[nN][aA][nN])\s*$"
FOUR_DIGITS = r"(?<![0-9])([0-9]{4})(?![0-9])"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_spaces(col: Column | str) -> Column:
    """Remove leading and trailing spaces: U+0020 and the other Unicode
    space separators, such as the no-break space."""
    return F.regexp_replace(_c(col), r"^\p{Z}+|\p{Z}+$", "")


def trimmed(col: Column | str) -> Column:
    """Text without white space at either end, tabs and no-break spaces included; empty gives NULL."""
    t = F.regexp_replace(_c(col), r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")
    return F.when(t != "", t)


def athlete_id(col: Column | str) -> Column:
    """Athlete id text as a bigint.

    Outer spaces and one trailing '.0' are removed; NULL, empty or
    non-integer text (or text beyond 64 bits) gives NULL.
    """
    t = F.regexp_replace(strip_spaces(col), r"\.0$", "")
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))


def medal(col: Column | str) -> Column:
    """'gold', 'silver' or 'bronze' (outer spaces removed, case ignored), else NULL."""
    m = F.lower(strip_spaces(col))
    return F.when(m.isin(*MEDALS), m)


def country_code(col: Column | str) -> Column:
    """Country code with outer spaces removed and upper-cased; empty gives NULL."""
    code = F.upper(strip_spaces(col))
    return F.when(code != "", code)


def sport_name(col: Column | str) -> Column:
    """Sport with outer spaces removed, case kept; empty gives NULL."""
    s = strip_spaces(col)
    return F.when(s != "", s)


def first_year(col: Column | str) -> Column:
    """The first run of exactly four digits, as an int; NULL when none."""
    y = F.regexp_extract(_c(col), FOUR_DIGITS, 1)
    return F.when(y != "", y.cast("int"))


def as_double(col: Column | str) -> Column:
    """Text read as a SQL cast to double reads it; rejected text gives NULL.

    Outer spaces are ignored. Unlike a bare ``try_cast``, type suffixes
    such as '1d' or '1.5f' are rejected, as SQL casts do.
    """
    c = _c(col)
    return F.when(c.rlike(NUMBER_TEXT), c.try_cast("double"))


def sex_of(col: Column | str) -> Column:
    """'Male' or 'Female' from the spellings m/male/f/female in any case."""
    s = F.lower(strip_spaces(col))
    return F.when(s.isin("m", "male"), F.lit("Male")).when(s.isin("f", "female"), F.lit("Female"))


def utc_timestamp_text(col: Column | str) -> Column:
    """Event-time text read as UTC, independent of the session time zone.

    Accepts 'yyyy-MM-dd HH:mm:ss' and 'yyyy-MM-ddTHH:mm:ss.SSSZ'; anything
    else gives NULL.
    """
    c = _c(col)
    plain = F.when(
        c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"),
        F.try_to_timestamp(F.concat(c, F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX")),
    )
    iso = F.when(
        c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z$"),
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX")),
    )
    return F.coalesce(plain, iso)


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds as a double (microsecond precision)."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def whole_seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in whole seconds, fractions cut toward zero."""
    diff = F.unix_micros(later) - F.unix_micros(earlier)
    return F.when(diff >= 0, F.floor(diff / 1_000_000)).otherwise(-F.floor(-diff / 1_000_000)).cast("bigint")
