"""Helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.session import run_dir

#: ASCII white space as a regular-expression class body and as characters.
SPACES = r"\x20\x09-\x0D"
SPACE_CHARS = " \t\n\x0b\f\r"
#: Characters of scripts written without spaces between words, as a class body: Thai to Burmese, Khmer,
#: Tai and Javanese scripts, kana and bopomofo, Han and Yi.
UNSPACED = (
    r"\u0E00-\u109F\u1780-\u17FF\u1950-\u1AAF\uA980-\uA9FF\uAA60-\uAA7F\u3005-\u3007\u3040-\u312F\u31A0-\u31FF"
    r"\u3400-\u4DBF\u4E00-\uA4CF\uF900-\uFAFF\uFF66-\uFF9F\x{20000}-\x{3FFFF}"
)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared checkpoint folder and read it back.

    Cuts the lineage: a lost executor costs the tasks since this point only.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def set_aside(docs: DataFrame, used: Sequence[str]) -> tuple[DataFrame, Callable[[DataFrame, Sequence[str]], DataFrame]]:
    """Keep columns that an operator does not use from clashing with its own.

    Gives ``docs`` with the other columns under neutral names, and a function
    that restores their names and appends the result columns named. An input
    column with the name of a result column is replaced by the result.
    """
    other = {c: f"_{i}" for i, c in enumerate(docs.columns) if c not in used}

    def restore(df: DataFrame, results: Sequence[str]) -> DataFrame:
        taken = {r.lower() for r in results}
        kept = [F.col(f"`{other.get(c, c)}`").alias(c) for c in docs.columns if c.lower() not in taken]
        return df.select(*kept, *results)

    return docs.select(*used, *(F.col(f"`{c}`").alias(n) for c, n in other.items())), restore


def row_key() -> Column:
    """Identifies a document by id and text, so that repeated or NULL ids do not mix texts.

    Rows equal in both are copies of one document and share its results.
    """
    return F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, even if lambdas inside ``body`` use it."""
    return F.transform(F.array(value), body)[0]


def spaced(text: Column) -> Column:
    """``text`` with a space on both sides of each character of a script that has none between words."""
    return F.when(text.rlike(f"[{UNSPACED}]"), F.regexp_replace(text, f"([{UNSPACED}])", " $1 ")).otherwise(text)


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it was."""
    slow = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    # lower() does the same many times faster unless the text holds other upper-case letters.
    return F.when(text.rlike(r"[\p{IsUppercase}\p{Lt}&&[^A-Z]]"), slow).otherwise(F.lower(text))
