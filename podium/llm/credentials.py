"""Finding secrets in texts: keywords first, patterns only where a keyword stands, then checksums.

An Aho-Corasick automaton finds every keyword in one pass; a pattern is tried
only from a keyword on. Tokens that carry their own checksum count only if it
is right. Hexadecimal keys have no keyword and are found by their run of digits.
"""

from __future__ import annotations

import functools
import re
import zlib

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.spans import SPANS

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Tokens of a public format: a prefix, 30 characters, and their CRC-32 as six base-62 digits.
CHECKED = re.compile(r"(gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
#: Kinds in the order in which spans with equal starts are listed.
KINDS = ("assign", "access", "hex", "checked")
#: Lower-case keywords and the kind of pattern that may start there.
KEYWORDS = dict.fromkeys(("password", "passwd", "secret", "token", "apikey", "api_key"), "assign") | {"akia": "access"}
KEYWORDS |= dict.fromkeys(("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"), "checked")


@functools.lru_cache(1)
def _automaton():
    import ahocorasick

    found = ahocorasick.Automaton()
    for word, kind in KEYWORDS.items():
        found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def checksum(body: str) -> str:
    """CRC-32 of ``body`` as six base-62 digits."""
    n, out = zlib.crc32(body.encode()), ""
    for _ in range(6):
        n, digit = divmod(n, 62)
        out = BASE62[digit] + out
    return out


def find_in(text: str) -> list[tuple[str, int, int, bool]]:
    """Kind, start, end and whether it is a base span, by start and then kind."""
    low = text.encode(errors="replace").lower().decode()  # A-Z only, so offsets stay
    after, found = dict.fromkeys(KINDS, 0), []
    for last, (kind, size) in _automaton().iter(low):
        start = last - size + 1
        if start < after[kind]:
            continue
        match = {"assign": ASSIGN, "access": ACCESS, "checked": CHECKED}[kind].match(text, start)
        if not match:
            continue
        after[kind] = match.end()  # a match that fails below is passed over, not tried again
        right = {
            "assign": lambda m: len(m[2]) >= 6, "access": lambda m: len(m[0]) >= 20, "checked": lambda m: checksum(m[2]) == m[3],
        }[kind](match)
        if right:
            found.append((kind, start, match.end(), kind != "checked"))
    found += [("hex", m.start(), m.end(), True) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def find_secrets(docs: DataFrame, text: str = "text", into: str = "secrets") -> DataFrame:
    """Add the spans of secrets in ``text`` as column ``into``, replacing a column of that name. NULL and empty texts have none."""

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        names = ("kind", "start", "end", "base")
        return pd.Series([[dict(zip(names, s)) for s in find_in(t)] if t else [] for t in texts], dtype=object)

    return docs.withColumn(into, spans(F.col(text)))
