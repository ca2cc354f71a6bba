"""Finding personal data: fixed patterns, and a trained tagger for what they miss.

The tagger is a linear-chain conditional random field over the shapes of words.
It reads stretches of words that hold a digit or an @, each with its
neighbours; no other word can be personal data of these kinds. Patterns that
could scan long runs again and again are anchored, so the work stays linear.
"""

from __future__ import annotations

import functools
import re
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.personal_examples import EXAMPLES
from podium.llm.spans import SPANS
from podium.llm.viterbi import best_labels

KINDS = ("email", "ip", "card", "phone")
LABELS = ("none", *KINDS)

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGITS = re.compile(r"[^0-9]+")
SPACE = frozenset(" \t\n\x0b\f\r")
TELLING = re.compile(r"[0-9@]")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Longer words, such as links and markup, are cut into parts, each read to its end.
LONG = 60
PART = re.compile(r"[A-Za-z0-9._%+()@-]+")


def luhn(number: str) -> bool:
    """Whether the last digit checks the others, as on payment cards."""
    digits = [int(d) for d in reversed(number)]
    return sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10 == 0


def _emails(text: str) -> Iterable[tuple[int, int]]:
    """From each @ outwards: the part before it is the run of allowed characters that ends there."""
    after, at = 0, text.find("@")
    while at >= 0:
        match = DOMAIN.match(text, at)
        start = at
        while match and start > after and text[start - 1] in LOCAL:
            start -= 1
        if match and start < at:
            after = match.end()
            yield start, after
        at = text.find("@", max(at + 1, after))


def base_spans(text: str) -> list[tuple[str, int, int, bool]]:
    """What the fixed patterns find, by kind and start."""
    found = [("email", *s, True) for s in _emails(text)]
    if not TELLING.search(text):
        return found
    found += [("ip", *m.span(), True) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) <= 255 for p in m[0].split("."))]
    for match in CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *match.span(), True))
    found += [("phone", *m.span(), True) for m in PHONE.finditer(text) if 8 <= len(DIGITS.sub("", m[0])) <= 15]
    return found


def stretches(text: str) -> list[list[tuple[int, int]]]:
    """Runs of words with a digit or an @, each with the word before and after; words as start and end.

    Each part of a long word is a run, between the parts beside it.
    """
    words: list[tuple[int, int]] = []
    found = TELLING.search(text)
    while found:
        start, floor = found.start(), words[-1][1] if words else 0
        while start > floor and text[start - 1] not in SPACE:
            start -= 1
        words.append((start, WORD.match(text, found.start()).end()))
        found = TELLING.search(text, words[-1][1])
    words = [part for word in words for part in _parts(text, *word)]
    runs: list[list[tuple[int, int]]] = []
    for word in words:
        if runs and not text[runs[-1][-1][1]:word[0]].strip(" \t\n\x0b\f\r"):
            runs[-1].append(word)
        else:
            runs.append([word])
    return [[*_neighbour(text, run[0][0], -1), *run, *_neighbour(text, run[-1][1], 1)] for run in runs]


def _parts(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """A word, or the parts of a long one with a digit or an @, cut at all marks that personal data does not hold."""
    if end - start <= LONG:
        return [(start, end)]
    return [m.span() for m in PART.finditer(text, start, end) if TELLING.search(m[0])]


def _neighbour(text: str, at: int, step: int) -> list[tuple[int, int]]:
    """The word before or after an offset, read up to 30 characters far: only its shape counts."""
    near = text[max(0, at - 30):at] if step < 0 else text[at:at + 30]
    inside = near and near[-1 if step < 0 else 0] not in SPACE
    words = list((PART if inside else WORD).finditer(near))
    if not words:
        return []
    word, base = words[-1 if step < 0 else 0], max(0, at - 30) if step < 0 else at
    return [(base + word.start(), base + word.end())]


def features(word: str) -> list[str]:
    """Shape, digit count, ends and check digits of a word."""
    word = word.strip(",;")
    shape = re.sub(r"([A-Za-z9])\1+", r"\1", re.sub("[0-9]", "9", re.sub(r"[^\W\d_]", "a", word)))
    digits = DIGITS.sub("", word)
    out = [f"shape {shape[:20]}", f"digits {len(digits)}", f"first {shape[:1]}", f"marks {re.sub('[a9]', '', shape)[:8]}"]
    if "@" in word[1:-1]:
        out.append("inner @")
    if len(digits) >= 15:
        out.append(f"luhn {luhn(digits)}")
    parts = word.split(":")[0].strip(".").split(".")
    if len(parts) == 4:
        out.append(f"octets {all(p.isdecimal() and len(p) < 4 and int(p) < 256 for p in parts)}")
    return out


class Tagger:
    """A linear-chain conditional random field with one weight per feature and label and one per pair of labels."""

    def __init__(self, sequences: Sequence[tuple[list[list[str]], list[int]]], rounds: int = 150, decay: float = 0.02):
        names = sorted({f for words, _ in sequences for word in words for f in word})
        self.index = {f: i for i, f in enumerate(names)}
        self.weights, self.steps = np.zeros((len(names), len(LABELS))), np.zeros((len(LABELS), len(LABELS)))
        known = [([[self.index[f] for f in word] for word in words], np.array(labels)) for words, labels in sequences]
        sums = [np.zeros_like(self.weights), np.zeros_like(self.steps)]
        for _ in range(rounds):
            slopes = [-decay * self.weights, -decay * self.steps]
            for words, labels in known:
                self._slope(words, labels, *slopes)
            for value, slope, total in zip((self.weights, self.steps), slopes, sums):
                total += slope**2
                value += 0.5 * slope / np.sqrt(total + 1e-8)

    def _slope(self, words: list[list[int]], labels: np.ndarray, weights: np.ndarray, steps: np.ndarray) -> None:
        """Add the slope of one sequence's log-likelihood: what is seen less what the model expects."""
        scores = np.array([self.weights[w].sum(axis=0) for w in words])
        forth, back = scores.copy(), np.zeros_like(scores)
        for t in range(1, len(words)):
            forth[t] += np.logaddexp.reduce(forth[t - 1][:, None] + self.steps, axis=0)
        for t in range(len(words) - 2, -1, -1):
            back[t] = np.logaddexp.reduce(self.steps + scores[t + 1] + back[t + 1], axis=1)
        whole = np.logaddexp.reduce(forth[-1])
        chance = np.exp(forth + back - whole)
        for t, word in enumerate(words):
            weights[word] -= chance[t]
            weights[word, labels[t]] += 1
            if t:
                steps -= np.exp(forth[t - 1][:, None] + self.steps + scores[t] + back[t] - whole)
                steps[labels[t - 1], labels[t]] += 1

    def decode(self, sequences: list[list[list[str]]]) -> list[np.ndarray]:
        """The likeliest labels of each sequence (Viterbi)."""
        none = np.zeros((0, len(LABELS)))
        scores = [np.array([self.weights[[self.index[f] for f in word if f in self.index]].sum(axis=0) for word in words]) if words else none for words in sequences]
        return best_labels(scores, self.steps)


def labelled(example: str) -> tuple[str, list[tuple[str, int, int]]]:
    """Text and spans of an example in which ``[kind:...]`` marks personal data."""
    text, spans = "", []
    for part in re.split(r"(\[(?:email|ip|card|phone):[^\]]+\])", example):
        if part.startswith("[") and part.endswith("]"):
            kind, _, inner = part[1:-1].partition(":")
            spans.append((kind, len(text), len(text) + len(inner)))
            part = inner
        text += part
    return text, spans


@functools.lru_cache(4)
def train(examples: tuple[str, ...] = tuple(EXAMPLES)) -> Tagger:
    """A tagger fitted to a labelled table, one example a row."""
    sequences = []
    for text, spans in map(labelled, examples):
        for words in stretches(text):
            labels = [next((LABELS.index(k) for k, a, b in spans if a < end and start < b), 0) for start, end in words]
            sequences.append(([features(text[a:b]) for a, b in words], labels))
    return Tagger(sequences)


def find_in(texts: Sequence[str], tagger: Tagger) -> list[list[tuple[str, int, int, bool]]]:
    """All spans of each text, by kind and start; the tagger's stand only where no pattern matched.

    Neighbouring words with one label are one span, cut where a pattern's span lies between them.
    """
    found = [base_spans(t) for t in texts]
    # By start, and the furthest end so far: enough to tell whether any span overlaps a word.
    taken = [sorted((a, b) for _, a, b, _ in spans) for spans in found]
    reach = [list(accumulate((b for _, b in spans), max, initial=0)) for spans in taken]
    past = [0] * len(texts)  # the word after a stretch may also be the one before the next
    runs = [(i, words) for i, t in enumerate(texts) for words in stretches(t)]
    tags = tagger.decode([[features(texts[i][a:b]) for a, b in words] for i, words in runs])
    for (i, words), labels in zip(runs, tags):
        labels = [0 if max(past[i], reach[i][bisect_left(taken[i], (b,))]) > a else label for (a, b), label in zip(words, labels)]
        at = 0
        while at < len(words):
            end = at + 1
            while end < len(words) and labels[end] == labels[at]:
                end += 1
            part = texts[i][words[at][0]:words[end - 1][1]]
            start = words[at][0] + len(part) - len(part.lstrip(",;:'\""))
            stop = words[end - 1][1] - (len(part) - len(part.rstrip(".,;:!?'\"")))
            if labels[at] and start < stop and TELLING.search(part):
                found[i].append((LABELS[labels[at]], start, stop, False))
                past[i] = stop
            at = end
    return [sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])) for spans in found]


def find_personal_data(docs: DataFrame, text: str = "text", into: str = "personal", examples: Sequence[str] = EXAMPLES) -> DataFrame:
    """Add the spans of personal data in ``text`` as column ``into``, replacing a column of that name.

    ``examples`` is the tagger's labelled table. NULL and empty texts have no spans.
    """
    tagger = train(tuple(examples))

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        names = ("kind", "start", "end", "base")
        return pd.Series([[dict(zip(names, s)) for s in found] for found in find_in([t or "" for t in texts], tagger)], dtype=object)

    return docs.withColumn(into, spans(F.col(text)))
