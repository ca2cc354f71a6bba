"""Joining documents whose sets of word shingles overlap.

Shingles are hashed into groups, so that a set becomes a point: its count in
each group. Two sets have at most as much in common as the sum of the smaller
counts. An R-tree over the points carries this bound to whole branches, by the
largest count in each group, and only pairs that pass it are compared in full.

Points of unrelated texts lie about equally far apart, so a tree alone would
not tell which machine needs which sets. That follows from groups as well: sets
that are alike enough differ in a known number of shingles at most, so of more
groups than that, one is equal in both. All sets that share such a group are
put into one family, with those of other groups that they lead to, and only
families are joined.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.common import staged
from podium.llm.near import identities, shingle_sets
from podium.llm.words import STEP, mixed, parts
from podium.operators.graph import connected_components

#: Groups of the points, sets on a page of the tree, and branches of a node.
GROUPS, PAGE, FAN = 64, 32, 8
#: Shingles of a family that one task joins with as many others.
BLOCK = 1 << 21
LOW = np.uint64(32)


@functools.lru_cache(8)
def classes(percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Size classes such that alike sets are in one or in neighbours: the least size, and by class the groups and how many may differ.

    The latter two are for sets of the class and the one below.
    """
    least = [1]
    while least[-1] < 1 << 40:
        least.append(least[-1] * 100 // percent + 1)
    sizes = np.array(least)
    differ = (100 - percent) * 2 * (sizes[1:] - 1) // (100 + percent)
    # Some groups to spare, so that those with a single shingle or none need not count.
    return sizes[:-1], np.where(differ > 0, differ + differ // 6 + 2, 0), differ


def shared_keys(grams: np.ndarray, n: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the groups of each set, one set after the other, and their count by set. Alike sets that are not equal share one."""
    least, groups, differ = classes(percent)
    spread, owner, keys, of = mixed(grams ^ STEP), np.repeat(np.arange(len(n)), n), [], []
    own = np.searchsorted(least, n, "right") - 1
    for ahead in (0, 1):
        meeting = own + ahead
        size = np.where(n > 0, groups[meeting], 0)
        begin, total = np.cumsum(size) - size, int(size.sum())
        inside = size[owner] > 0
        who = owner[inside]
        place = begin[who] + ((grams[inside] >> LOW) * size[who].astype(np.uint64) >> LOW).astype(np.int64)
        sums = np.zeros(total, np.uint64)
        np.add.at(sums, place, spread[inside])
        group_of = np.repeat(np.arange(len(n)), size)
        weak = np.bincount(place, minlength=total) < 2
        # Alike sets have size - differ equal groups: if fewer are weak, a strong one is equal too.
        enough = np.bincount(group_of, weak, len(n)) < size - differ[meeting]
        told = ~weak | ~enough[group_of]
        name = meeting[group_of].astype(np.uint64) << LOW | (np.arange(total) - begin[group_of]).astype(np.uint64)
        keys.append(mixed(sums + mixed(name * STEP))[told])
        of.append(group_of[told])
    order = np.argsort(np.concatenate(of), kind="stable")
    return np.concatenate(keys)[order], np.bincount(np.concatenate(of), minlength=len(n))


def _rows(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """doc_id, n (shingles), set (identity of the shingle set) and keys of each document."""

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in parts(b)):
            grams, n = shingle_sets(part["text"], size)
            keys, sizes = shared_keys(grams, n, percent)
            ends = np.cumsum(sizes)
            each = pa.array([keys[a:b].tobytes() for a, b in zip(ends - sizes, ends)], pa.binary())
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(n), identities(grams, n)[0], each], ["doc_id", "n", "set", "keys"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(shingled, "doc_id long, n long, set long, keys binary")


def _related(rows: DataFrame) -> DataFrame:
    """Pairs node, group of sets that share a key; each set of a key is paired with the least."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in (batch.slice(at, 1000) for at in range(0, len(batch), 1000)):
                keys = np.frombuffer(b"".join(some["keys"].to_pylist()), np.int64)
                sizes = pa.compute.binary_length(some["keys"]).to_numpy() // 8
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(np.repeat(some["set"].to_numpy(), sizes))], ["key", "set"])

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, least = None, 0
        for batch in batches:
            if not len(batch):
                continue
            key, sets = batch["key"].to_numpy(), batch["set"].to_numpy()
            new = np.diff(key, prepend=key[0]) != 0
            new[0] = key[0] != last
            run = np.cumsum(new)
            first = np.append(least, sets[new])[run]
            last, least = key[-1], first[-1]
            found = np.unique(np.stack([sets, first])[:, sets != first], axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], ["node", "group"])

    keyed = rows.where("n > 0").select("set", "keys").mapInArrow(each, "key long, set long")
    return keyed.repartition("key").sortWithinPartitions("key", "set").mapInArrow(pairs, "node long, group long").distinct()


def _families(related: DataFrame) -> DataFrame:
    """node and family of the sets in ``related``: any two with a key in common are in one family, and few sets are in several."""
    lead = related.groupBy("node").agg(F.min("group").alias("least")).withColumnRenamed("node", "of")
    found = related.unionByName(related.select(F.col("group").alias("node"), "group")).withColumnRenamed("group", "family")
    # The sets of a key have its least set in common, so also the one that this leads to.
    for _ in range(2):
        found = found.join(lead, F.col("family") == F.col("of"), "left").select("node", F.coalesce("least", "family").alias("family")).distinct()
    return found


class Points:
    """An R-tree over count vectors: pages of near points, and above them the largest counts of every ``FAN`` nodes."""

    def __init__(self, points: np.ndarray, n: np.ndarray):
        self.order = np.concatenate(self._packed(points, np.arange(len(points))))
        most, least = points[self.order], n[self.order]
        self.levels = [(most, least)]
        for width in (PAGE, *[FAN] * 20):
            if len(most) <= FAN:
                break
            at = np.arange(0, len(most), width)
            most, least = np.maximum.reduceat(most, at), np.minimum.reduceat(least, at)
            self.levels.append((most, least))

    def _packed(self, points: np.ndarray, some: np.ndarray) -> list[np.ndarray]:
        """``some`` cut in half where its points are spread most, again and again, down to pages."""
        if len(some) <= PAGE:
            return [some]
        own = points[some]
        some = some[np.argsort(own[:, np.argmax(own.max(axis=0) - own.min(axis=0))], kind="stable")]
        half = -(-len(some) // (2 * PAGE)) * PAGE
        return self._packed(points, some[:half]) + self._packed(points, some[half:])

    def search(self, point: np.ndarray, n: int, wanted: np.ndarray, percent: int) -> np.ndarray:
        """The ``wanted`` sets (a flag for each) that may be alike enough to a set of ``n`` shingles, likeliest first."""
        wanted = wanted[self.order]
        flags = [wanted]
        for width in (PAGE, *[FAN] * 20)[: len(self.levels) - 1]:
            flags.append(np.logical_or.reduceat(flags[-1], np.arange(0, len(flags[-1]), width)))
        nodes = np.flatnonzero(flags[-1])
        for level in range(len(self.levels) - 1, -1, -1):
            most, least = self.levels[level]
            common = np.minimum(most[nodes], point).sum(axis=1)
            passed = (100 + percent) * common >= percent * (n + least[nodes])
            nodes, common = nodes[passed], common[passed]
            if level:
                width = PAGE if level == 1 else FAN
                nodes = (nodes[:, None] * width + np.arange(width)).ravel()
                nodes = nodes[nodes < len(flags[level - 1])]
                nodes = nodes[flags[level - 1][nodes]]
        return self.order[nodes[np.argsort(-common / (n + least[nodes]), kind="stable")]]


def joined(grams: np.ndarray, n: np.ndarray, left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    """For each set, one of those that it is connected with by links between the sets ``left`` and ``right``.

    The sets stand one after the other in ``grams``, ``n`` shingles each. If
    ``left`` is ``right``, its sets are joined with each other.
    """
    begin, owner = np.cumsum(n) - n, np.repeat(np.arange(len(n)), n)
    points = np.bincount(owner * GROUPS + (grams % np.uint64(GROUPS)).astype(np.int64), minlength=len(n) * GROUPS).reshape(-1, GROUPS)
    values, number = np.unique(grams, return_inverse=True)
    tree, label, mark = Points(points[right], n[right]), np.arange(len(n)), np.zeros(len(values), bool)
    for at, one in enumerate(left):
        wanted = label[right] != label[one]
        if left is right:
            wanted[at:] = False
        if not wanted.any():
            continue
        found, some = right[tree.search(points[one], n[one], wanted, percent)], 4
        mark[number[begin[one]:begin[one] + n[one]]] = True
        while len(found):
            # The likeliest first: what they link needs no further comparison.
            near, found, some = found[:some], found[some:], some * 8
            size = n[near]
            first = np.cumsum(size) - size
            common = np.add.reduceat(mark[number[np.repeat(begin[near] - first, size) + np.arange(size.sum())]].astype(np.int64), first)
            for other in near[100 * common >= percent * (n[one] + size - common)]:
                label[label == label[other]] = label[one]
            found = found[label[found] != label[one]]
        mark[number[begin[one]:begin[one] + n[one]]] = False
    return label


def _links(docs: DataFrame, members: DataFrame, size: int, percent: int, block: int) -> DataFrame:
    """Links node, group between the sets of each family. ``members`` has set, family, n and a doc_id that has the set."""
    blocks = members.groupBy("family").agg((F.sum("n") / block).cast("int").alias("last"))
    own = F.pmod(F.xxhash64("set"), F.col("last") + 1).cast("int")
    # A large family is cut into blocks, and every two blocks meet in a task of their own.
    cells = F.transform(F.sequence(F.lit(0), "last"), lambda b: F.struct(F.least(b, "block").alias("i"), F.greatest(b, "block").alias("j")))
    members = members.join(blocks, "family").withColumn("block", own).withColumn("cells", cells)
    members = members.select(F.col("doc_id").alias("_id"), F.col("set"), "family", "block", "cells")
    # The members grow with the documents, so they are never broadcast.
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    wanted = texts.join(members.hint("merge"), F.col("doc_id").eqNullSafe(F.col("_id")))

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in parts(b)):
            grams, n = shingle_sets(part["text"], size)
            ends = np.cumsum(n)
            own = identities(grams, n)[0]
            names = ["set", "family", "block", "cells"]
            each = pa.array([grams[a:b].tobytes() for a, b in zip(ends - n, ends)], pa.binary())
            # Another text with the same doc_id may have come along.
            yield pa.RecordBatch.from_arrays([*(part[c] for c in names), each], [*names, "grams"]).filter(pa.compute.equal(own, part["set"]))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if len(batch):
                keys = [batch[c].to_numpy() for c in ("family", "i", "j")]
                cuts = [0, *(1 + np.flatnonzero(np.any([np.diff(k) != 0 for k in keys], axis=0))).tolist(), len(batch)]
                for a, b in zip(cuts, cuts[1:]):
                    cell = batch.slice(a, b - a)
                    if held and any(held[0][c][0] != cell[c][0] for c in ("family", "i", "j")):
                        yield links(held)
                        held = []
                    held.append(cell)
        if held:
            yield links(held)

    def links(cell: list[pa.RecordBatch]) -> pa.RecordBatch:
        sets, first = np.unique(np.concatenate([b["set"].to_numpy() for b in cell]), return_index=True)
        texts = [x for b in cell for x in b["grams"].to_pylist()]
        grams, n = np.frombuffer(b"".join(texts[i] for i in first), np.uint64), np.array([len(texts[i]) // 8 for i in first])
        block = np.concatenate([b["block"].to_numpy() for b in cell])[first]
        left, right = (np.flatnonzero(block == cell[0][c][0].as_py()) for c in "ij")
        if cell[0]["i"][0] == cell[0]["j"][0]:
            right = left
        label = joined(grams, n, left, right, percent) if len(left) and len(right) else np.arange(len(n))
        linked = np.flatnonzero(label != np.arange(len(n)))
        return pa.RecordBatch.from_arrays([pa.array(sets[linked]), pa.array(sets[label[linked]])], ["node", "group"])

    cell = "struct<i:int,j:int>"
    full = wanted.select("text", "set", "family", "block", "cells").mapInArrow(shingled, f"set long, family long, block int, cells array<{cell}>, grams binary")
    dealt = full.select("set", "family", "block", F.explode("cells").alias("cell"), "grams").select("set", "family", "block", "cell.i", "cell.j", "grams")
    return dealt.repartition("family", "i", "j").sortWithinPartitions("family", "i", "j").mapInArrow(join, "node long, group long")


def _components(pairs: DataFrame) -> DataFrame:
    """node and component of all sets in pairs node, group."""
    member = pairs.unionByName(pairs.select(F.col("group").alias("node"), "group"))
    return connected_components(member.select("node"), member)


def link_overlapping(docs: DataFrame, size: int = 5, percent: int = 80, block: int = BLOCK) -> DataFrame:
    """Group documents that are linked by shingle sets with a Jaccard similarity of ``percent`` % or more.

    ``docs`` has doc_id and text; a shingle is ``size`` words in a row, with A-Z
    lower-cased, or all words of a shorter text. Gives a row for each row of
    ``docs``: doc_id, ``n_shingles`` and ``component_id``, the smallest doc_id
    that links lead to. A text without words, or NULL, is linked with nothing.
    Rows that repeat a doc_id are grouped by their own texts. Sets are told
    apart by 64 bits. ``block`` bounds the shingles that a task holds.
    """
    rows = staged(_rows(docs, size, percent), "overlap-rows")
    sets = staged(rows.where("n > 0").groupBy("set").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n")), "overlap-sets")
    related = staged(_related(rows), "overlap-related")
    parts = None
    if not related.isEmpty():
        members = staged(_families(related).join(sets, F.col("node") == F.col("set")).drop("node"), "overlap-families")
        links = staged(_links(docs, members, size, percent, block), "overlap-links")
        parts = None if links.isEmpty() else _components(links)
    if parts is None:
        sets = sets.withColumn("component", F.col("set"))
    else:
        sets = sets.join(parts, F.col("node") == F.col("set"), "left").withColumn("component", F.coalesce("component", "set"))
    least = sets.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = rows.select("doc_id", "n", F.when(F.col("n") > 0, F.col("set")).alias("set")).join(sets.join(least, "component").select("set", "component_id"), "set", "left")
    component = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"))
