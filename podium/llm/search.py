"""Ranked lexical search: the best documents for each of many queries.

Documents are cut down to the terms that queries ask for, each with its terms
from frequent to rare. Sorted so, documents that begin with the same terms
share a path of a tree. Every node knows the most often that each term occurs
in a document below it, and the least length factor there, which bound the
score of all of them. A query goes down the tree depth first, best branch
first, and leaves out what cannot reach its best documents so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.common import staged
from podium.llm.words import MARKS, parts, word_hashes

#: Bytes of query text handled in one pass over the documents.
PASS_BYTES = 16 << 20
#: Distinct terms of the queries that share a tree, unless one query has more, and cells of its table of documents by terms.
TERMS, CELLS = 4096, 1 << 24
#: Documents that are scored together at the end of a path, and the most terms of a path.
PAGE, DEPTH = 32, 16
#: Stands for a NULL doc_id, which comes last among equals.
LAST = (1 << 63) - 1
VECTORS = "doc_id long, n long, terms binary, times binary"


class Group(NamedTuple):
    """Queries that share a tree: their numbers, all their terms from frequent to rare, and each query's terms (as places there) and weights."""

    queries: list[int]
    terms: np.ndarray
    asked: list[tuple[np.ndarray, np.ndarray]]


def _vectors(docs: DataFrame, known: np.ndarray) -> DataFrame:
    """Each document's term count and, of the ``known`` terms (sorted hashes), which it has and how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in parts(b)):
            words, n = word_hashes(part["text"], lower=True, apart=MARKS)
            at = np.minimum(np.searchsorted(known, words), len(known) - 1)
            hit = known[at] == words
            cells, times = np.unique(np.repeat(np.arange(len(n)), n)[hit] * len(known) + at[hit], return_counts=True)
            ends = np.searchsorted(cells, np.arange(len(n) + 1) * len(known))
            terms, times = (cells % len(known)).astype(np.uint32), times.astype(np.uint32)
            sliced = [pa.array([x[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary()) for x in (terms, times)]
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(n), *sliced], ["doc_id", "n", "terms", "times"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, VECTORS)


def _holders(vectors: DataFrame) -> DataFrame:
    """How many documents have each term: at most one row per term of the queries."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            more = np.bincount(np.frombuffer(b"".join(batch["terms"].to_pylist()), np.uint32), minlength=len(total))
            more[: len(total)] += total
            total = more
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["term", "docs"])

    return vectors.select("terms").mapInArrow(count, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs"))


def _groups(queries: list[np.ndarray], holders: np.ndarray, total: int) -> list[Group]:
    """Queries with few enough terms between them to share a tree. A query is an array of terms, repeats included."""
    weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * int(d) + 1))) for d in holders], np.int64)
    together: list[list[int]] = []
    known: set[int] = set()
    for i, terms in enumerate(queries):
        own = set(terms[holders[terms] > 0].tolist())
        if not own:
            continue
        if not together or len(known | own) > TERMS:
            together.append([])
            known = set()
        together[-1].append(i)
        known |= own
    groups = []
    for numbers in together:
        terms = np.unique(np.concatenate([queries[i] for i in numbers]))
        terms = terms[holders[terms] > 0]
        place = dict(zip(terms[np.lexsort((terms, -holders[terms]))].tolist(), range(len(terms))))
        asked = []
        for i in numbers:
            own, times = np.unique(queries[i][holders[queries[i]] > 0], return_counts=True)
            asked.append((np.array([place[t] for t in own.tolist()]), weights[own] * times))
        groups.append(Group(numbers, np.fromiter(place, np.int64, len(place)), asked))
    return groups


def scores(times: np.ndarray, factor: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Score of each row of term counts, by its length factor; grows with the counts and falls with the factor."""
    times = times.astype(np.int64)
    return (weights * (1_000_000_000 * times // (1000 * times + 12 * factor[:, None]))).sum(axis=1)


class Tree:
    """Documents by the path of their terms. ``times`` counts terms (columns, from frequent to rare) in documents (rows)."""

    def __init__(self, doc_ids: np.ndarray, factor: np.ndarray, times: np.ndarray):
        docs, terms = np.nonzero(times)
        depth = np.arange(len(docs)) - np.searchsorted(docs, docs)
        paths = np.full((len(times), DEPTH), -1)
        paths[docs[depth < DEPTH], depth[depth < DEPTH]] = terms[depth < DEPTH]
        order = np.lexsort(paths.T[::-1])
        self.paths, self.doc_ids, self.factor, self.times = paths[order], doc_ids[order], factor[order], times[order]
        self.pages: list[int] = []
        self.children: list[list[int]] = []
        spans: list[tuple[int, int]] = []
        self.root = self._grow(0, len(order), 0, spans)
        ends = [*self.pages[1:], len(order)]
        self.most = np.array([self.times[self.pages[a]:ends[b - 1]].max(axis=0) for a, b in spans])
        self.least = np.array([self.factor[self.pages[a]:ends[b - 1]].min() for a, b in spans])
        self.span = [(self.pages[a], ends[b - 1]) for a, b in spans]

    def _grow(self, first: int, end: int, depth: int, spans: list[tuple[int, int]]) -> int:
        """Make the node of the documents ``first`` to ``end``, which share ``depth`` terms, and those below it."""
        while depth < DEPTH and self.paths[first, depth] == self.paths[end - 1, depth]:
            depth += 1
        begin, below = len(self.pages), []
        if end - first <= PAGE:
            self.pages.append(first)
        elif depth == DEPTH:
            below = [self._grow(at, min(at + PAGE, end), depth, spans) for at in range(first, end, PAGE)]
        else:
            cuts = [*(first + 1 + np.flatnonzero(np.diff(self.paths[first:end, depth]))).tolist(), end]
            at = first
            for cut, after in zip(cuts, [*cuts[1:], None]):
                # Neighbouring branches of a few documents share a page.
                if after is None or after - at > PAGE:
                    below.append(self._grow(at, cut, depth, spans))
                    at = cut
        spans.append((begin, len(self.pages)))
        self.children.append(below)
        return len(spans) - 1

    def search(self, terms: np.ndarray, weights: np.ndarray, best: tuple[np.ndarray, np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
        """``best`` (scores and doc_ids, best first) with the documents of this tree that belong there; ``k`` at most."""
        waiting = [(self.root, math.inf)]
        while waiting:
            node, bound = waiting.pop()
            floor = best[0][k - 1] if len(best[0]) == k else 1
            if bound < floor:
                continue
            if below := self.children[node]:
                bounds = scores(self.most[np.ix_(below, terms)], self.least[below], weights)
                order = np.argsort(bounds, kind="stable")
                waiting += [(below[i], bounds[i]) for i in order if bounds[i] >= floor]
                continue
            page = slice(*self.span[node])
            found = scores(self.times[page][:, terms], self.factor[page], weights)
            good = np.flatnonzero(found >= floor)
            if len(good):
                both = np.concatenate([best[0], found[good]]), np.concatenate([best[1], self.doc_ids[page][good]])
                order = np.lexsort((both[1], -both[0]))[:k]
                best = both[0][order], both[1][order]
        return best


def _best(vectors: DataFrame, groups: list[Group], vocabulary: int, total: int, words: int, k: int) -> DataFrame:
    """For each query, the best documents of each partition."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {i: (np.empty(0, np.int64), np.empty(0, np.int64)) for g in groups for i in g.queries}
        for batch in batches:
            batch = batch.filter(pa.compute.greater(pa.compute.binary_length(batch["terms"]), 0))
            for group in groups:
                column = np.full(vocabulary, -1)
                column[group.terms] = np.arange(len(group.terms))
                rows = max(PAGE, CELLS // len(group.terms))
                for part in (batch.slice(at, rows) for at in range(0, len(batch), rows)):
                    sizes = pa.compute.binary_length(part["terms"]).to_numpy() // 4
                    terms, times = (np.frombuffer(b"".join(part[c].to_pylist()), np.uint32) for c in ("terms", "times"))
                    cells = np.zeros((len(part), len(group.terms)), np.uint32)
                    place, doc = column[terms], np.repeat(np.arange(len(part)), sizes)
                    cells[doc[place >= 0], place[place >= 0]] = times[place >= 0]
                    ids = part["doc_id"].fill_null(LAST).to_numpy()
                    tree = Tree(ids, 75 + 25 * part["n"].to_numpy() * total // words, cells)
                    for i, asked in zip(group.queries, group.asked):
                        best[i] = tree.search(*asked, best[i], k)
        for i, (score, doc) in best.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(doc), i)), pa.array(doc), pa.array(score)], ["query", "doc_id", "score"])

    return vectors.mapInArrow(search, "query long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents with the highest scores for each item: item_id, rank (from 1), doc_id and score.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are
    left out. Terms are runs of letters, digits and non-ASCII characters, with
    A-Z lower-cased. Frequent terms weigh little, and repeats in a long document
    add less (BM25 in whole numbers). Documents without a common term are not
    ranked; equal scores are by doc_id, NULL last. NULL and empty texts have no
    terms. Every row counts, so repeated documents are ranked one by one and
    repeated items are answered each.

    Items are read ``PASS_BYTES`` at a time, each with a pass over ``docs``.
    """
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = size // PASS_BYTES + 1
    found = [_ranked(docs, items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i), k) for i in range(passes)]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def _ranked(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    spark, kind = docs.sparkSession, dict(items.dtypes)["item_id"]
    asked = items.select("item_id", "text").where("text is not null").collect()
    words, n = word_hashes(pa.array([r.text for r in asked], pa.string()), lower=True, apart=MARKS)
    known, terms = np.unique(words, return_inverse=True)
    none = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    if not len(known):
        return none
    vectors = staged(_vectors(docs, known), "search-vectors")
    total, length = vectors.where("n > 0").agg(F.count(F.lit(1)), F.sum("n")).first()
    counted = _holders(vectors).toPandas()
    holders = np.zeros(len(known), np.int64)
    holders[counted["term"]] = counted["docs"]
    groups = _groups(np.split(terms, np.cumsum(n)[:-1]), holders, total)
    if not groups:
        return none
    best = _best(vectors, groups, len(known), total, length, k)
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(asked)], f"number long, item_id {kind}")
    doc = F.nullif("doc_id", F.lit(LAST))
    return ranked.join(names, F.col("query") == F.col("number")).select("item_id", "rank", doc.alias("doc_id"), "score")
