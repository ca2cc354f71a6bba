"""Spans found in texts: their column type, and digests of them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Code-point offsets, end exclusive; ``base`` is true for spans that a fixed pattern found.
SPANS = "array<struct<kind:string,start:int,end:int,base:boolean>>"


def as_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined in their order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def base_only(spans: Column) -> Column:
    return F.filter(spans, lambda s: s["base"])


def count_of(spans: Column, kind: str) -> Column:
    """How many base spans are of ``kind``."""
    return F.size(F.filter(spans, lambda s: s["base"] & (s["kind"] == kind))).cast("long")
