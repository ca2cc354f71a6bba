"""Winnowing: fingerprints that are sure to match wherever two texts share a long enough run of words.

The words' k-grams are hashed and the smallest hash of every window of w
k-grams is kept with its position, the rightmost on ties. Which k-gram wins
depends on the window's words alone, so any k + w - 1 words that two texts
share give both at least one equal fingerprint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.common import SPACES, let, spaced

#: A fingerprint is one long: the top 36 bits of the hash, then the place counted down, so that the minimum is rightmost.
PLACE_BITS = 28
PLACES = (1 << PLACE_BITS) - 1


def word_hashes(words: Column) -> Column:
    """Each word's hash; the empty strings that splitting leaves at the ends are no words."""
    return F.transform(F.array_remove(words, ""), lambda w: F.xxhash64(w))


def gram_hashes(hashes: Column, n: int, seed: int = 42) -> Column:
    """The hash of each run of ``n`` word hashes; of the whole array if it is shorter; none if it is empty.

    ``hashes`` must be cheap to evaluate again, such as a :func:`let` variable.
    """
    starts = F.slice(hashes, 1, F.greatest(F.size(hashes) - (n - 1), F.lit(1)))
    return F.transform(starts, lambda x, i: F.xxhash64(F.lit(seed), x, *(F.get(hashes, i + j) for j in range(1, n))))


def fingerprint(hashes: Column, k: int, w: int) -> Column:
    """Fingerprints of an array of word hashes, as packed longs in the order of the text."""

    def winners(grams: Column) -> Column:
        starts = F.slice(grams, 1, F.greatest(F.size(grams) - (w - 1), F.lit(1)))
        return F.array_distinct(F.transform(starts, lambda x, i: F.least(x, *(F.get(grams, i + j) for j in range(1, w)))))

    def packed(h: Column) -> Column:
        grams = gram_hashes(h, k)
        return F.transform(grams, lambda g, i: g.bitwiseAND(F.lit(~PLACES)).bitwiseOR(F.lit(PLACES).cast("long") - i))

    return let(hashes, lambda h: let(packed(h), winners))


def hash_part(prints: Column) -> Column:
    """The hashes of packed fingerprints, without places."""
    return F.transform(prints, lambda p: F.shiftright(p, PLACE_BITS))


def as_text(prints: Column) -> Column:
    """Fingerprints as ``hash@place`` in hexadecimal and decimal, comma-joined."""
    def one(p: Column) -> Column:
        place = F.lit(PLACES) - p.bitwiseAND(F.lit(PLACES))
        return F.concat(F.hex(F.shiftrightunsigned(p, PLACE_BITS)), F.lit("@"), place.cast("string"))

    return F.array_join(F.transform(prints, one), ",")


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes among all hashes of two fingerprints, 0 to 1; two empty ones are alike."""
    common, every = F.size(F.array_intersect(a, b)), F.size(F.array_union(a, b))
    return F.when(every == 0, 1.0).otherwise(common / F.greatest(every, F.lit(1)))


def fingerprint_texts(df: DataFrame, texts: dict[str, str], k: int = 4, w: int = 8) -> DataFrame:
    """Add a fingerprint column for each text column: ``texts`` maps text column to result column.

    Words are runs of anything but ASCII white space; in scripts written without
    spaces, such as Chinese, Japanese and Thai, each character is a word. NULL
    and blank texts have an empty fingerprint; a text of under k words has one
    of all its words.
    """
    for text, name in texts.items():
        words = F.split(spaced(F.coalesce(F.col(text), F.lit(""))), f"[{SPACES}]+")
        df = df.withColumn(name, fingerprint(word_hashes(words), k, w))
    return df


def compare_versions(df: DataFrame, text: str, others: dict[str, str], k: int = 4, w: int = 8) -> DataFrame:
    """How alike each row's ``text`` is to other text columns of the row, by their fingerprints.

    ``others`` maps a text column to the name of its likeness. Adds
    ``fingerprint``, ``<column>_fingerprint`` for each other text, and the
    likenesses. Same-named input columns are replaced.
    """
    prints = fingerprint_texts(df, {text: "fingerprint"} | {c: f"{c}_fingerprint" for c in others}, k, w)
    for column, name in others.items():
        prints = prints.withColumn(name, likeness(hash_part(F.col("fingerprint")), hash_part(F.col(f"{column}_fingerprint"))))
    return prints
