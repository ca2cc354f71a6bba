"""Removing passages that occurred before, to the word.

Runs of ``length`` words are the edges of a De Bruijn graph over the corpus.
Neighbouring edges of a document that share a minimizer (the least hash among
their shorter word grams) travel as one compacted piece, dealt out by that
minimizer, so equal edges meet wherever they occur. Edges of a phrase that many
documents share are dealt out one by one instead. Each edge seen before gets
the coordinates of its first occurrence. Pieces that follow each other both in
the document and at the source are then joined into maximal repeated spans.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.common import set_aside, staged
from podium.llm.words import STEP, mixed, parts, sequence_hashes, sliding, within_text, word_hashes

#: Words in the grams among which a minimizer is chosen.
GRAM = 8
#: Of one document in ``PART``, the share that must have a minimizer for its edges to be dealt out one by one.
FREQUENT, PART = 0.01, 64
#: Stands for a NULL doc_id, which comes first.
NO_ID = -(1 << 63)
PIECE = "anchor long, doc long, twin long, start int, edges binary, source_doc long, source_start int, n int"
REPEAT = "doc long, twin long, start int, n int, source_doc long, source_start int"


def _runs(breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First place and length of the runs that begin where ``breaks`` is true."""
    first = np.flatnonzero(breaks)
    return first, np.diff(np.append(first, len(breaks)))


def _minimizers(words: np.ndarray, length: int) -> np.ndarray:
    return sliding(sequence_hashes(words, GRAM), length - GRAM + 1, np.minimum)


def _frequent(docs: DataFrame, length: int) -> np.ndarray:
    """Minimizers of phrases that many documents share, from a part of the documents.

    They only decide which task an edge goes to, never whether it is a repeat.
    At most 1 / ``FREQUENT`` times as many as a document has on average.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in parts(b)):
            words, counts = word_hashes(part["text"])
            inside = within_text(counts, length)
            owner = np.repeat(np.arange(len(counts)), counts)[: len(inside)][inside]
            each = np.unique(np.stack([owner.astype(np.uint64), _minimizers(words, length)[inside]]), axis=1)[1] if inside.any() else np.empty(0, np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(each.view(np.int64))], ["anchor"])

    some = docs.where(F.pmod(F.xxhash64("doc", "twin"), F.lit(PART)) == 0)
    held = some.select("text").mapInArrow(found, "anchor long").groupBy("anchor").agg(F.count(F.lit(1)).alias("docs"))
    many = some.agg(F.greatest(F.count(F.lit(1)) * FREQUENT, F.lit(4)).alias("many"))
    rows = held.join(F.broadcast(many), F.col("docs") > F.col("many")).select("anchor").toPandas()
    return np.sort(rows["anchor"].to_numpy(np.int64).view(np.uint64))


def _pieces(docs: DataFrame, length: int) -> DataFrame:
    """The edges of all documents as pieces; those seen before within a batch are told apart already, as repeats."""
    frequent = _frequent(docs, length)

    def cut(part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        doc, twin = part["doc"].to_numpy(), part["twin"].to_numpy()
        words, counts = word_hashes(part["text"])
        inside = within_text(counts, length)
        if not inside.any():
            return
        begin, owner = np.cumsum(counts) - counts, np.repeat(np.arange(len(counts)), counts)[: len(inside)][inside]
        start = (np.arange(len(inside))[inside] - begin[owner]).astype(np.int32)
        edge = sequence_hashes(words, length)[inside]
        anchor = _minimizers(words, length)[inside]
        anchor = np.where(np.isin(anchor, frequent), edge, anchor)
        _, first, same = np.unique(edge, return_index=True, return_inverse=True)
        source = first[same]
        again = (doc[owner[source]] != doc[owner]) | (twin[owner[source]] != twin[owner]) | (start[source] != start)
        shift = np.where(again, source - np.arange(len(edge)), 0)
        new = np.ones(len(edge), bool)
        new[1:] = (owner[1:] != owner[:-1]) | (again[1:] != again[:-1]) | (shift[1:] != shift[:-1]) | (~again[1:] & (anchor[1:] != anchor[:-1]))
        new[1:] |= again[1:] & (owner[source[1:]] != owner[source[:-1]])
        at, n = _runs(new)
        repeat = again[at]
        edges = [None if r else edge[a:a + m].tobytes() for a, m, r in zip(at, n, repeat)]
        even = mixed(doc[owner[at]].view(np.uint64) * STEP + start[at].astype(np.uint64))
        key = np.where(repeat, even, anchor[at]).view(np.int64)  # repeats only pass through, evenly dealt
        arrays = [key, doc[owner[at]], twin[owner[at]], start[at], pa.array(edges, pa.binary()), doc[owner[source[at]]], start[source[at]], n.astype(np.int32)]
        yield pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], [x.split()[0] for x in PIECE.split(", ")])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by([("doc", "ascending"), ("twin", "ascending")])
            for part in parts(batch, most=2 << 20):
                yield from cut(part)

    return docs.mapInArrow(pieces, PIECE)


def _seen_before(pieces: DataFrame) -> DataFrame:
    """Runs of edges that occurred earlier in the corpus, with the place where they did first."""

    def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Pieces come by anchor, then by document: what is new within an anchor is a first occurrence.
        held, known = None, [np.empty(0, t) for t in (np.uint64, np.int64, np.int64, np.int32)]
        for batch in batches:
            if not len(batch):
                continue
            anchor, doc, twin, start, n = (batch[c].to_numpy() for c in ("anchor", "doc", "twin", "start", "n"))
            told = batch["edges"].is_null().to_numpy(zero_copy_only=False)
            if told.any():
                yield pa.RecordBatch.from_arrays([batch[x.split()[0]] for x in REPEAT.split(", ")], [x.split()[0] for x in REPEAT.split(", ")]).filter(pa.array(told))
            rows = np.flatnonzero(~told)
            if not len(rows):
                continue
            edge = np.frombuffer(b"".join(batch["edges"].drop_null().to_pylist()), np.uint64)
            row = np.repeat(rows, n[rows])
            place = start[row] + np.arange(len(row), dtype=np.int32) - np.repeat(np.cumsum(n[rows]) - n[rows], n[rows]).astype(np.int32)
            group = np.cumsum(np.diff(anchor[row], prepend=anchor[row[0]]) != 0)
            # The edges already known for the anchor that the last batch ended in go first.
            carried = known if held == anchor[row[0]] else [k[:0] for k in known]
            values = [np.concatenate(x) for x in zip(carried, (edge, doc[row], twin[row], place))]
            group = np.concatenate([np.zeros(len(carried[0]), np.int64), group])
            _, first, same = np.unique(values[0], return_index=True, return_inverse=True)
            last = first[group[first] == group[-1]]
            held, known = anchor[row[-1]], [v[np.sort(last)] for v in values]
            source = first[same][len(carried[0]):]
            _, docs, twins, places = values
            again = (docs[source] != doc[row]) | (twins[source] != twin[row]) | (places[source] != place)
            new = np.ones(len(row), bool)
            new[1:] = (row[1:] != row[:-1]) | (again[1:] != again[:-1]) | (docs[source[1:]] != docs[source[:-1]]) | (places[source[1:]] != places[source[:-1]] + 1)
            at, size = _runs(new)
            at, size = at[again[at]], size[again[at]].astype(np.int32)
            arrays = [doc[row[at]], twin[row[at]], place[at], size, docs[source[at]], places[source[at]]]
            yield pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], [x.split()[0] for x in REPEAT.split(", ")])

    return pieces.repartition("anchor").sortWithinPartitions("anchor", "doc", "twin", "start").mapInArrow(repeats, REPEAT)


def repeated_spans(docs: DataFrame, length: int = 20) -> DataFrame:
    """Maximal spans of edges that occurred before: doc, twin (hash of the text), start, n (edges), source_doc, source_start."""
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), F.xxhash64("text").alias("twin"), "text")
    found = _seen_before(_pieces(rows, length))
    # A piece goes on where the one before it ends, here and at the source: one path.
    order = Window.partitionBy("doc", "twin").orderBy("start")
    follows = (
        (F.lag(F.col("start") + F.col("n")).over(order) == F.col("start")) & (F.lag("source_doc").over(order) == F.col("source_doc"))
        & (F.lag(F.col("source_start") + F.col("n")).over(order) == F.col("source_start"))
    )
    paths = found.withColumn("new", F.when(follows, 0).otherwise(1)).withColumn("path", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return paths.groupBy("doc", "twin", "path").agg(
        F.min("start").alias("start"), F.sum("n").cast("int").alias("n"), F.first("source_doc").alias("source_doc"), F.min("source_start").alias("source_start")
    ).drop("path")


def drop_repeated_passages(docs: DataFrame, length: int = 20) -> DataFrame:
    """Remove every word inside a run of ``length`` words that also starts earlier: in a smaller doc_id, or before in the same text.

    ``docs`` has doc_id and text. Words are runs of anything but ASCII white
    space. Adds ``n_words``, ``n_removed`` and ``kept_text``, the other words
    joined by spaces. NULL has no words; a NULL doc_id comes first. Repeated
    rows are one document; texts that share a doc_id come in a fixed order.
    """
    rows, restore = set_aside(docs, ["doc_id", "text"])
    spans = staged(repeated_spans(docs, length).select("doc", "twin", "start", "n"), "passages")
    spans = spans.groupBy("doc", "twin").agg(F.collect_list("start").alias("starts"), F.collect_list("n").alias("sizes"))
    keys = (F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)) == F.col("doc")) & (F.xxhash64("text") == F.col("twin"))

    @F.pandas_udf("n_words long, n_removed long, kept_text string")
    def cut(texts: pd.Series, starts: pd.Series, sizes: pd.Series) -> pd.DataFrame:
        out = []
        for text, at, n in zip(texts, starts, sizes):
            words = (text or "").encode().split()
            total = len(words)
            if at is not None:
                depth = np.zeros(total + 1, np.int64)
                np.add.at(depth, at, 1)
                np.add.at(depth, np.asarray(at) + np.asarray(n) + length - 1, -1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
            out.append((total, total - len(words), b" ".join(words).decode()))
        return pd.DataFrame(out, columns=["n_words", "n_removed", "kept_text"])

    found = rows.join(spans, keys, "left").withColumn("cut", cut("text", "starts", "sizes"))
    names = ["n_words", "n_removed", "kept_text"]
    return restore(found.select(*(c for c in found.columns if c != "cut"), "cut.*"), names)
