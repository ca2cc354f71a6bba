"""Finding benchmark items inside training documents.

Winnowed fingerprints of documents and items are joined to find the documents
that may hold an item; their windows are then compared in full, which extends
each hit to every word that an item covers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.common import let, lower_ascii, row_key, set_aside, spaced, staged
from podium.llm.winnow import fingerprint, gram_hashes, hash_part, word_hashes

#: What stands between words: ASCII but digits and, once lower-cased, letters.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words in a fingerprinted gram; with windows of ``window - GRAM + 1`` grams, each window has a fingerprint.
GRAM = 5


def _hashes(text: Column) -> Column:
    return word_hashes(F.split(F.coalesce(text, F.lit("")), BETWEEN))


def _marks(hashes: Column, window: int, lengths: list[int], item: bool = False) -> Column:
    """What a text and an item that it holds have in common: winnowed fingerprints, and whole short items.

    A document has grams of every length in ``lengths``; an item has
    fingerprints if it fills a window, else the one gram of its own length.
    """

    def every(h: Column) -> Column:
        none = F.array().cast("array<bigint>")
        long = F.when(F.size(h) >= window, hash_part(fingerprint(h, GRAM, window - GRAM + 1))).otherwise(none)
        short = (F.when(F.size(h) == n if item else F.size(h) >= n, gram_hashes(h, n, n)).otherwise(none) for n in lengths)
        return F.array_distinct(F.concat(long, *short))

    return let(hashes, every)


def _windows(hashes: Column, window: int, lengths: list[int], item: bool = False) -> Column:
    """Place, length and hash of each full window, and of grams as long as some short item."""

    def of_length(h: Column, n: int) -> Column:
        grams = F.transform(gram_hashes(h, n, n), lambda g, i: F.struct(i.alias("at"), F.lit(n).alias("n"), g.alias("gram")))
        fits = F.size(h) == n if item and n < window else F.size(h) >= n
        return F.when(fits, grams).otherwise(F.array().cast("array<struct<at:int,n:int,gram:bigint>>"))

    return let(hashes, lambda h: F.concat(*(of_length(h, n) for n in [*lengths, window])))


def passages_only(items: DataFrame, least: int) -> DataFrame:
    """The items of at least ``least`` words; in scripts written without spaces, each character counts as one.

    With these alone, every hit of :func:`mark_contaminated` is that long, or fills a window.
    """
    return items.where(F.size(_hashes(spaced(F.lower("text")))) >= least)


def mark_contaminated(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Mark documents that hold ``window`` consecutive words of an item, or a shorter item whole.

    ``docs`` has doc_id and text, ``items`` item_id and text. A-Z are
    lower-cased; words are runs of digits, letters and non-ASCII characters.
    Adds ``n_words``, ``n_hit`` (words inside such windows), ``item_ids``
    (sorted as strings) and ``contaminated``. Texts that are NULL or without a
    word neither hit nor are hit. Repeated rows get equal results.
    """
    rows, restore = set_aside(docs, ["doc_id", "text"])
    # lower() may merge more words than lower-casing A-Z does, so candidates found by it miss nothing.
    coarse, exact = _hashes(F.lower("text")), _hashes(lower_ascii(F.col("text")))
    sizes = items.select(F.size(exact).alias("n")).where(F.col("n").between(1, window - 1)).distinct()
    lengths = sorted(r.n for r in sizes.collect())  # under ``window`` values

    item_marks = items.select(F.explode(_marks(coarse, window, lengths, item=True)).alias("mark")).distinct()
    marks = rows.select(row_key().alias("doc"), F.explode(_marks(coarse, window, lengths)).alias("mark"))
    likely = staged(marks.join(item_marks, "mark").select("doc").distinct(), "decontaminate")

    wanted = items.select(F.col("item_id").cast("string").alias("item"), F.explode(_windows(exact, window, lengths, item=True)).alias("w"))
    wanted = wanted.groupBy("w.n", "w.gram").agg(F.collect_set("item").alias("items"))
    candidates = rows.select(row_key().alias("doc"), "text").join(likely, "doc", "left_semi").dropDuplicates(["doc"])
    windows = candidates.select("doc", F.explode(_windows(exact, window, lengths)).alias("w")).select("doc", "w.*")
    hits = windows.join(wanted, ["n", "gram"]).groupBy(F.col("doc").alias("_doc")).agg(
        F.sort_array(F.collect_set(F.struct("at", "n"))).alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("item_ids")
    )
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))

    def grow(acc: Column, s: Column) -> Column:
        end = F.greatest(acc["end"], s["at"] + s["n"])
        return F.struct(end.alias("end"), (acc["n"] + end - F.greatest(acc["end"], s["at"])).alias("n"))

    covered = hits.select("_doc", F.aggregate("spans", start, grow)["n"].cast("long").alias("n_hit"), "item_ids")
    n_words = F.size(F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), BETWEEN), "")).cast("long")
    found = rows.withColumn("n_words", n_words).withColumn("_key", row_key()).join(covered, F.col("_key") == F.col("_doc"), "left")
    found = found.withColumn("n_hit", F.coalesce("n_hit", F.lit(0).cast("long"))).withColumn("item_ids", F.coalesce("item_ids", F.array().cast("array<string>")))
    return restore(found.withColumn("contaminated", F.col("n_hit") > 0), ["n_words", "n_hit", "item_ids", "contaminated"])
