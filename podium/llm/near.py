"""Near-duplicate documents, linked by the share of word shingles that they have in common.

Each document's shingle set is summed up in a SetSketch: registers that hold
the truncated logarithm of a minimum over the set, so that sketches of parts
merge by maximum and like sets have equal registers. Bands of registers bring
likely pairs together, a likelihood estimate over all registers drops the
unlikely ones, and the full sets confirm the rest.

Equal sets count as one from the start, and the members of a bucket are first
compared with two of its members only. Each member's likeliest pair is confirmed
first; other pairs whose ends hang on one centre by then need no check. The sets of buckets that still span several components are then joined on
their rarest shingles: sets that are alike enough must share one of these, while
relatives under the threshold hardly ever do. No pair is left out, and pairs
inside a component are never listed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.common import staged
from podium.llm.words import mixed, parts, sequence_hashes, within_text, word_hashes
from podium.operators.graph import connected_components

REGISTERS = 80
#: Base and rate of the registers: value k stands for minima around BASE ** (1 - k) / RATE.
BASE, RATE = 1.001, 20.0
#: Registers in a band. Narrow bands find pairs, wide ones split large families into close relatives.
BANDS = [slice(i, i + 4) for i in range(0, REGISTERS, 4)] + [slice(i, i + 8) for i in range(0, REGISTERS, 8)]
#: An odd factor and a mask for each register's hash function.
FACTORS, MASKS = (np.random.default_rng(7).integers(0, 1 << 32, (2, REGISTERS), np.uint32) | np.array([[1], [0]], np.uint32))
#: Ratio between the limits of the size classes that sets are joined by.
CLASS = 1.05
KEY = "struct<k1:bigint,k2:bigint>"


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, one text after the other, and their count by text.

    A text of under ``size`` words has one shingle of all its words.
    """
    words, counts = word_hashes(texts, lower=True)
    of_text = np.repeat(np.arange(len(counts)), counts)
    inside = within_text(counts, size)
    grams, owner = sequence_hashes(words, size)[inside], of_text[: len(inside)][inside]
    begin = np.cumsum(counts) - counts
    short = np.flatnonzero((counts > 0) & (counts < size))
    whole = [sequence_hashes(words[begin[i]:begin[i] + counts[i]], counts[i])[0] for i in short]
    grams, owner = np.concatenate([grams, np.array(whole, np.uint64)]), np.concatenate([owner, short])
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    return grams[new], np.bincount(owner[new], minlength=len(counts))


def sketches(grams: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The registers of each set; sets start at ``first`` and none is empty."""
    short, out = (grams >> np.uint64(32)).astype(np.uint32), np.empty((len(first), REGISTERS))
    for i in range(REGISTERS):
        # The least of exponential draws belongs to the largest of uniform ones.
        out[:, i] = np.maximum.reduceat((short ^ MASKS[i]) * FACTORS[i], first)
    least = -np.log((out + 0.5) / 2.0**32) / RATE
    return np.clip(np.floor(1 - np.log(least) / np.log(BASE)), 0, 65535).astype(np.uint16)


def estimated(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """The likeliest Jaccard similarity of pairs of sets, from all their registers and their sizes."""
    more, less = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    u = (n_a / (n_a + n_b))[:, None]
    v = 1 - u
    share = np.linspace(0, 1, 65)[None, :] * np.minimum(u / v, v / u)

    def chance(x: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-x * (BASE - 1) / BASE) / np.log(BASE), 1e-12, 1)

    above, below = chance(u - v * share), chance(v - u * share)
    fit = more * np.log(above) + less * np.log(below) + (REGISTERS - more - less) * np.log(np.clip(1 - above - below, 1e-12, 1))
    return np.take_along_axis(share, fit.argmax(axis=1)[:, None], axis=1)[:, 0]


def identities(grams: np.ndarray, n: np.ndarray) -> list[pa.Array]:
    """Two 64-bit sums over each set, which equal sets share; 0 for empty ones."""
    full, first = np.flatnonzero(n), (np.cumsum(n) - n)[n > 0]
    sums = [np.zeros(len(n), np.uint64), np.zeros(len(n), np.uint64)]
    if len(full):
        for out, values in zip(sums, (grams, mixed(grams ^ np.uint64(0x5851F42D4C957F2D)))):
            out[full] = np.add.reduceat(values, first)
    return [pa.array(x.view(np.int64)) for x in sums]


def _sketched(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n (set size), a 128-bit identity of the set (k1, k2) and its registers; NULL registers for an empty set."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in parts(b)):
            grams, n = shingle_sets(part["text"], size)
            full = np.flatnonzero(n)
            registers = np.full(len(n), None, object)
            if len(full):
                registers[full] = [r.tobytes() for r in sketches(grams, (np.cumsum(n) - n)[full])]
            arrays = [part["doc_id"], pa.array(n), *identities(grams, n), pa.array(registers, pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n", "k1", "k2", "registers"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sketch, "doc_id long, n long, k1 long, k2 long, registers binary")


def _buckets(sets: DataFrame) -> DataFrame:
    """The bucket of each set in every band of registers."""

    def bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            registers = np.frombuffer(b"".join(batch["registers"].to_pylist()), np.uint16).reshape(len(batch), REGISTERS).astype(np.uint64)
            for i, band in enumerate(BANDS):
                key = np.full(len(batch), i + 1, np.uint64)
                for column in registers[:, band].T:
                    key = mixed(key * np.uint64(0x9E3779B97F4A7C15) + column)
                yield pa.RecordBatch.from_arrays([batch["set"], pa.array(key.view(np.int64))], ["set", "bucket"])

    return sets.select("set", "registers").mapInArrow(bands, f"set {KEY}, bucket long")


def _shared(buckets: DataFrame) -> DataFrame:
    """Buckets of several sets, with their member count and each set's ``weight``: the members it meets over all its buckets."""
    sizes = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    shared = staged(buckets.join(sizes, "bucket"), "near-shared")
    return staged(shared.join(shared.groupBy("set").agg(F.sum("members").alias("weight")), "set"), "near-weights")


def _first_pairs(buckets: DataFrame) -> DataFrame:
    """Each set with two of its bucket, and the weight of the latter."""
    # The heaviest member is the one that most others resemble, such as the original of many edits; the other is drawn, to reach the rest.
    draws = [-F.col("weight"), F.xxhash64("bucket", "set")]
    drawn = [F.min(F.struct(draw.alias("draw"), "set", "weight")).alias(f"c{i}") for i, draw in enumerate(draws)]
    centres = buckets.groupBy("bucket").agg(*drawn)
    both = F.array_distinct(F.array(*(F.struct(F.col(c)["set"].alias("set"), F.col(c)["weight"].alias("weight")) for c in ("c0", "c1"))))
    centres = centres.select("bucket", F.explode(both).alias("c")).select("bucket", F.col("c.set").alias("b"), F.col("c.weight").alias("weight"))
    return buckets.select("bucket", F.col("set").alias("a")).join(centres, "bucket").where(F.col("a") != F.col("b")).select("a", "b", "weight").distinct()


def _open_sets(buckets: DataFrame, parts: DataFrame | None) -> DataFrame:
    """The sets, with their components, of buckets that span several components and hold more than two sets."""
    placed = buckets.where("members > 2").select("bucket", "set")
    if parts is None:
        placed = placed.withColumn("component", F.col("set"))
    else:
        placed = placed.join(parts.withColumnRenamed("node", "set"), "set", "left").withColumn("component", F.coalesce("component", "set"))
    spread = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return placed.join(spread.where(F.col("low") != F.col("high")).select("bucket"), "bucket").select("set", "component").distinct()


def _rare_pairs(full: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Pairs a, b of ``members`` in different components that share a shingle rare enough in both; all alike pairs are among them.

    Two sets that have at least m shingles in common share one that has m - 1
    of the others behind it in either set, in any order of all shingles.
    Ordered from rare to frequent, few pairs that are not alike do.
    """
    shingles = full.join(members, "set").select("set", "component", F.size("grams").alias("n"), F.explode("grams").alias("gram"))
    # Shingles of a single component link nothing and count as the rarest.
    spread = shingles.groupBy("gram").agg(F.count(F.lit(1)).alias("sets"), F.min("component").alias("low"), F.max("component").alias("high"))
    spread = spread.where(F.col("low") != F.col("high")).select("gram", "sets")
    behind = F.row_number().over(Window.partitionBy("set").orderBy(F.col("sets").desc(), F.col("gram").desc()))
    ranked = shingles.join(spread, "gram").withColumn("behind", behind).where(100 * F.col("behind") >= percent * F.col("n"))
    ranked = staged(ranked.select("gram", "set", "component", "n", "behind"), "near-rare")

    def size_class(n: Column) -> Column:
        return F.floor(F.log(n) / math.log(CLASS)).cast("int")

    def enough(behind: str, sizes: Column) -> Column:
        return (100 + percent) * F.col(behind) >= percent * sizes

    smaller = ranked.where(enough("behind", 2 * F.col("n"))).withColumn("class", size_class(F.col("n")))
    smaller = smaller.select("gram", "class", *(F.col(c).alias(f"{c}_b") for c in ("set", "component", "n", "behind")))
    classes = F.sequence(size_class(F.col("n") * percent / 100) - 1, size_class(F.col("n")))
    larger = ranked.withColumn("class", F.explode(classes)).where(enough("behind", F.col("n") + F.pow(F.lit(CLASS), F.col("class")) * 0.999))
    alike = (F.col("n_b") <= F.col("n")) & (100 * F.col("n_b") >= percent * F.col("n")) & (F.col("component") != F.col("component_b"))
    met = larger.join(smaller, ["gram", "class"]).where(alike & enough("behind", F.col("n") + F.col("n_b")) & enough("behind_b", F.col("n") + F.col("n_b")))
    return met.select(F.greatest("set", "set_b").alias("a"), F.least("set", "set_b").alias("b"), F.lit(0).cast("long").alias("weight")).distinct()


def _likely(pairs: DataFrame, sets: DataFrame, least: float) -> DataFrame:
    """The pairs a, b that may be alike enough, with both sizes and the estimated similarity."""

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint16).reshape(-1, REGISTERS) for c in ("ra", "rb"))
                like = estimated(a, b, batch["na"].to_numpy(), batch["nb"].to_numpy())
                keep = pa.array(like >= least - 4 * np.sqrt(least * (1 - least) / REGISTERS))
                yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], batch["na"], batch["nb"], batch["weight"], pa.array(like)], ["a", "b", "na", "nb", "weight", "like"]).filter(keep)

    side = {x: sets.select(F.col("set").alias(x), F.col("n").alias(f"n{x}"), F.col("registers").alias(f"r{x}")) for x in "ab"}
    near_size = F.least("na", "nb") >= F.lit(least) * F.greatest("na", "nb")
    both = pairs.join(side["a"], "a").join(side["b"], "b").where(near_size)
    return both.mapInArrow(estimate, f"a {KEY}, b {KEY}, na long, nb long, weight long, like double")


def _full_sets(docs: DataFrame, size: int) -> DataFrame:
    """Each distinct shingle set of ``docs``: its identity and all its shingle hashes."""

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in parts(b)):
            grams, n = shingle_sets(part["text"], size)
            ends = pa.array(np.concatenate([[0], np.cumsum(n)]).astype(np.int32))
            arrays = [*identities(grams, n), pa.ListArray.from_arrays(ends, pa.array(grams.view(np.int64)))]
            yield pa.RecordBatch.from_arrays(arrays, ["k1", "k2", "grams"])

    found = docs.select("text").mapInArrow(shingles, "k1 long, k2 long, grams array<bigint>")
    return found.select(F.struct("k1", "k2").alias("set"), "grams").dropDuplicates(["set"])


def _confirmed(pairs: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """The pairs a, b whose full sets are alike enough."""
    for x in "ab":
        pairs = pairs.join(full.select(F.col("set").alias(x), F.col("grams").alias(f"g{x}")), x)
    common = F.size(F.array_intersect("ga", "gb"))
    return pairs.where(100 * common >= percent * (F.col("na") + F.col("nb") - common)).select("a", "b")


def _stars(links: DataFrame) -> DataFrame:
    """node and star: for each linked set the centre it hangs on, followed one link further. Equal stars mean one component."""
    one = links.groupBy("a").agg(F.min(F.struct(F.xxhash64("b").alias("draw"), "b"))["b"].alias("star"))
    two = one.select(F.col("a").alias("star"), F.col("star").alias("next"))
    return one.join(two, "star", "left").select(F.col("a").alias("node"), F.coalesce("next", "star").alias("star"))


def _components(links: DataFrame) -> DataFrame:
    """node and component of every set with a link; links to one b make one group."""
    member = links.select(F.col("a").alias("node"), F.col("b").alias("group")).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("group")))
    return connected_components(member.select("node"), member)


def link_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles have a Jaccard similarity of ``percent`` % or more.

    ``docs`` has doc_id and text; A-Z are lower-cased. Gives one row for each
    row of ``docs``: doc_id, ``n_shingles``, ``component_id`` (the smallest
    doc_id that links lead to) and ``kept`` (whether it is the document's own).
    A text without words, or NULL, is linked with nothing. Rows that repeat a
    doc_id are grouped by their own texts; a NULL doc_id is never kept if its
    group has another.
    """
    rows = staged(_sketched(docs, size), "near-sketches").withColumn("set", F.struct("k1", "k2"))
    # Equal sets are one class; its smallest doc_id stands for it.
    sets = rows.where("n > 0").groupBy("set").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("registers").alias("registers"))
    sets = staged(sets, "near-classes")
    parts = _parts(docs, sets, size, percent)
    if parts is None:
        sets = sets.withColumn("component", F.lit(None).cast(KEY))
    else:
        sets = sets.join(parts.withColumnRenamed("node", "set"), "set", "left")
    sets = sets.select("set", "doc_id", F.coalesce("component", "set").alias("component"))
    least = sets.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = rows.join(sets.join(least, "component").select("set", "component_id"), "set", "left")
    component = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    found = found.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def _parts(docs: DataFrame, sets: DataFrame, size: int, percent: int) -> DataFrame | None:
    """Components of the sets that have links; None if no set has."""
    buckets = _shared(staged(_buckets(sets), "near-buckets"))
    likely, links, parts = staged(_likely(_first_pairs(buckets), sets, percent / 100), "near-pairs"), None, None
    if not likely.isEmpty():
        links = _links(docs, sets, likely, size, percent)
        parts = _components(links)
    still_open = staged(_open_sets(buckets, parts), "near-open")
    if still_open.isEmpty():
        return parts
    full = _full_sets_of(docs, sets, still_open, size)
    likely = _likely(_rare_pairs(full, still_open, percent), sets, percent / 100)
    further = staged(_confirmed(staged(likely, "near-pairs"), full, percent), "near-links")
    if further.isEmpty():
        return parts
    return _components(further if links is None else links.unionByName(further))


def _full_sets_of(docs: DataFrame, sets: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """The shingles of the ``wanted`` sets, from the documents that stand for them."""
    members = wanted.select("set").join(sets.select("set", "doc_id"), "set").select(F.col("doc_id").alias("_id")).distinct()
    return staged(_full_sets(docs.join(members, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi"), size), "near-sets")


def _links(docs: DataFrame, sets: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """Confirmed pairs a, b, enough of them to link all sets that the alike ones of ``pairs`` link."""
    full = _full_sets_of(docs, sets, pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct(), size)
    # Of the pairs that look alike enough, those with the centre that a whole family shares come first.
    first = Window.partitionBy("a").orderBy((F.col("like") >= percent / 100).desc(), F.col("weight").desc(), F.xxhash64("b"), "b")
    ranked = staged(pairs.withColumn("place", F.row_number().over(first)), "near-round")
    links = staged(_confirmed(ranked.where("place = 1"), full, percent), "near-links")
    stars = _stars(links)
    apart = ranked.where("place > 1").drop("place")
    for x in "ab":
        apart = apart.join(stars.select(F.col("node").alias(x), F.col("star").alias(f"s{x}")), x, "left")
    apart = apart.where(F.coalesce("sa", "a") != F.coalesce("sb", "b")).drop("sa", "sb")
    return links.unionByName(staged(_confirmed(staged(apart, "near-pairs"), full, percent), "near-links"))
