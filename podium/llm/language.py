"""Telling a text's language, also where it changes within the text.

Each word is scored for every language by its byte trigrams; the scripts that
a language is written in narrow the candidates. A best path over the words,
with a penalty for each switch, then labels spans, so that single odd words do
not break a text up. The text's language is the one of most of its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.viterbi import best_labels
from podium.llm.words import LOWER, joined, parts, word_bounds

GRAMS = 1 << 16
#: First lead byte of each range of scripts in UTF-8: ASCII, Latin, Greek, Cyrillic, Hebrew, Arabic, other,
#: Indic and South-East Asian, symbols, kana, Han, Hangul, other.
RANGES = [0x00, 0xC3, 0xCD, 0xD0, 0xD6, 0xD8, 0xDC, 0xE0, 0xE2, 0xE3, 0xE4, 0xEA, 0xEE]
SYMBOLS = {0xC2, 0xE2, 0xEE, 0xEF}
PREDICTION = "lang string, score double, spans array<struct<lang:string,start:int,end:int>>"


def _scripts() -> np.ndarray:
    """By byte: the script range of the letter that it starts, 0 for none. Latin letters are one range."""
    out = np.zeros(256, np.uint8)
    for b in range(256):
        if chr(b).isascii():
            out[b] = chr(b).isalpha()
        elif b >= 0xC2 and b not in SYMBOLS:
            out[b] = max(1, np.searchsorted(RANGES, b, "right") - 1)
    return out


SCRIPT = _scripts()
ASCII_LETTER = np.array([chr(b).isascii() and chr(b).isalpha() for b in range(256)])
N_SCRIPTS = len(RANGES)


def _grams(data: np.ndarray) -> np.ndarray:
    """For each byte, a 16-bit hash of it and its neighbours, A-Z lower-cased and white space as one."""
    low = np.where(LOWER[data] < 33, 32, LOWER[data]).astype(np.uint32)
    near = np.concatenate([[np.uint32(32)], low, [np.uint32(32)]])
    code = (near[:-2] << np.uint32(16)) | (near[1:-1] << np.uint32(8)) | near[2:]
    return (code * np.uint32(2654435761)) >> np.uint32(16)


class Model:
    """Log-likelihood of each trigram and fitness of each script range, by language."""

    def __init__(self, counts: pd.DataFrame):
        """``counts`` has lang, gram and n; grams from ``GRAMS`` on count letters by script range."""
        self.langs = sorted(counts["lang"].unique())
        table = np.zeros((len(self.langs), GRAMS + N_SCRIPTS))
        table[counts["lang"].map({x: i for i, x in enumerate(self.langs)}), counts["gram"]] = counts["n"]
        grams, scripts = table[:, :GRAMS] + 0.5, table[:, GRAMS:]
        self.grams = np.ascontiguousarray(np.log(grams / grams.sum(axis=1, keepdims=True)).T.astype(np.float32))
        used = (scripts > 0.01 * scripts.sum(axis=1, keepdims=True)).T
        # A script that no known language uses tells nothing.
        self.scripts = np.where(used | ~used.any(axis=1, keepdims=True), 0, -30).astype(np.float32)

    def word_scores(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start of each word, its score for each language, and whether it has a letter."""
        start, end = word_bounds(data)
        if not len(start):
            return start, np.zeros((0, len(self.langs))), np.zeros(0, bool)
        script = SCRIPT[data]
        # Words follow each other with white space between, which scores nothing.
        each = self.grams[_grams(data)]
        each[script == 0] = 0
        scores = np.add.reduceat(each, start, axis=0).astype(np.float64)
        widest = np.maximum.reduceat(script, start)
        return start, scores + self.scripts[widest] * (widest > 0)[:, None], widest > 0


def _unsettled(scores: np.ndarray, of_text: np.ndarray, first: np.ndarray, best: np.ndarray, penalty: float) -> np.ndarray:
    """Texts in which some stretch gains more than ``penalty`` by another language than the text's best.

    In all others no switch can pay, so one label is the best path.
    """
    out = np.zeros(len(first), bool)
    base, far = scores[np.arange(len(scores)), best[of_text]], of_text * 1e9  # sets the texts' sums apart
    for lang in range(scores.shape[1]):
        run = np.cumsum(scores[:, lang] - base)
        before = np.concatenate([[0.0], run[:-1]]) - far
        out |= np.maximum.reduceat(run - far - np.minimum.accumulate(before), first) > penalty
    return out


def predict(texts: pa.Array, model: Model, penalty: float) -> list[tuple[str | None, float, list[tuple[str, int, int]]]]:
    """Language, score from 0 to 1 and spans (language, first word, word after the last) of each text.

    Without a letter the language is ``und``; with letters, but no language in the model, it is None.
    """
    out: list = [("und", 0.0, [])] * len(texts)
    if not model.langs:
        return [(None, 0.0, []) if _has_letter(t or "") else o for t, o in zip(texts.to_pylist(), out)]
    data, begins = joined(texts)
    start, scores, lettered = model.word_scores(data)
    counts = np.diff(np.searchsorted(start, np.append(begins, len(data))))
    full = np.flatnonzero(counts)
    if not len(full):
        return out
    first, of_text = (np.cumsum(counts) - counts)[full], np.repeat(np.arange(len(full)), counts[full])
    # Lead bytes tell scripts, but digits, marks and signs share them with letters.
    plain = np.logical_or.reduceat(ASCII_LETTER[data], begins)
    total = np.add.reduceat(scores, first, axis=0)
    best = total.argmax(axis=1)
    mixed = np.flatnonzero(_unsettled(scores, of_text, first, best, penalty))
    steps = np.where(np.eye(len(model.langs), dtype=bool), 0.0, -penalty)
    paths = dict(zip(mixed, best_labels([scores[first[i]:first[i] + counts[full[i]]] for i in mixed], steps)))
    for i, row in enumerate(full):
        if not plain[row] and not _has_letter(texts[row].as_py()):
            continue
        own = total[i]
        if i in paths:
            path = paths[i]
            cuts = [0, *(np.flatnonzero(np.diff(path)) + 1), len(path)]
            spans = [(model.langs[path[a]], int(a), int(b)) for a, b in zip(cuts, cuts[1:])]
            label = int(np.bincount(path, weights=lettered[first[i]:first[i] + len(path)] + 1e-9).argmax())
            share = float((path == label).mean())
            own = scores[first[i]:first[i] + len(path)][path == label].sum(axis=0)
        else:
            label, share = int(best[i]), 1.0
            spans = [(model.langs[label], 0, int(counts[row]))]
        odds = np.exp(np.clip((own - own[label]) / np.sqrt(counts[row]), -50, 50))
        out[row] = (model.langs[label], share * float(1 / odds.sum()), spans)
    return out


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def sample(labelled: DataFrame, per_language: int) -> DataFrame:
    """Text and lang of about ``per_language`` documents of each language, or of all if it has fewer, chosen by a hash.

    The document with a language's least hash is always among them, so no language is left out.
    """
    known = labelled.where("lang != 'und' and text is not null").select("text", "lang", F.xxhash64("doc_id", "text").alias("draw"))
    sizes = known.groupBy("lang").agg(F.count("*").alias("n"), F.min("draw").alias("least"))
    # Hashes are spread evenly over all longs.
    top = F.when(F.col("n") <= per_language, (1 << 63) - 1).otherwise((F.lit(2.0**64) * per_language / F.col("n") - 2.0**63).cast("long"))
    limits = sizes.select("lang", F.greatest(top, "least").alias("top"))
    return known.join(F.broadcast(limits), "lang").where("draw <= top").select("text", "lang")


def train(labelled: DataFrame, per_language: int = 20_000) -> Model:
    """A model from ``labelled`` (doc_id, text, lang), counted over about ``per_language`` documents of each language.

    The bound holds for each language by itself, so a rare one is learned from
    all its documents however large the others are. Rows without a text or a
    language, or with language ``und``, are left out. Only the table of counts
    (65,549 rows for a language at most) reaches the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), object)
            for lang in set(langs):
                table = tables.setdefault(lang, np.zeros(GRAMS + N_SCRIPTS, np.int64))
                for part in parts(batch.filter(pa.array(langs == lang))):
                    data, _ = joined(part["text"])
                    script = SCRIPT[data]
                    table[:GRAMS] += np.bincount(_grams(data)[script > 0], minlength=GRAMS)
                    table[GRAMS:] += np.bincount(script, minlength=N_SCRIPTS) * (np.arange(N_SCRIPTS) > 0)
        for lang, table in tables.items():
            used = np.flatnonzero(table)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used)), pa.array(used), pa.array(table[used])], ["lang", "gram", "n"])

    counts = sample(labelled, per_language).mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    return Model(counts.toPandas())


def identify(docs: DataFrame, model: Model, into: str = "language", penalty: float = 12.0) -> DataFrame:
    """Add column ``into`` with lang, score (0 to 1) and spans of each ``text``, replacing a column of that name.

    A text that is NULL or has no letter is ``und`` with score 0 and no spans.
    If the model knows no language, lang is NULL for all other texts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one table row per trigram, whatever the corpus

    @F.arrow_udf(PREDICTION)
    def language(texts: pa.Array) -> pa.Array:
        batch, found = pa.RecordBatch.from_arrays([texts], ["text"]), []
        for part in parts(batch, most=1 << 19):
            found += predict(part["text"], shared.value, penalty)
        rows = [{"lang": x, "score": score, "spans": [{"lang": y, "start": a, "end": b} for y, a, b in spans]} for x, score, spans in found]
        span = pa.struct([("lang", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        return pa.array(rows, pa.struct([("lang", pa.string()), ("score", pa.float64()), ("spans", pa.list_(span))]))

    return docs.withColumn(into, language("text"))
