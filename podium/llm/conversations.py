"""Repairing the structure of conversations with the fewest edits.

A conversation is sound if its roles read system (or not), then user and
assistant in turn. Every way to get there is a path through a small graph
whose edges keep, re-role or delete a turn, or insert an empty one. An edge's
weight is a single integer: its cost stands in the high digits, its edits in
low digits of the turn's own place, padded with zeros. So the least sum is the
cheapest repair and, among equals, the one whose edits come first in the
alphabet; nothing else needs to be compared.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.common import SPACE_CHARS, SPACES

#: Edits in alphabetical order: delete, insert, keep, re-role. Their digit is their place, from 1; 0 fills up.
EDITS = "DIKR"
COST = dict(zip(EDITS, (2, 5, 0, 1)))
#: What a turn that breaks off costs unless it is deleted.
OPEN_COST = 5
#: States: nothing yet, system only, user last, assistant last; by state, what may follow and where it leads.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: Kinds of turns: the role's initial (or another), times sound, to be deleted, broken off; and the end.
INITIALS, SOUND, DOOMED, OPEN = "sua?", 0, 1, 2
END = 12
#: Bits of a turn's low digits: up to two insertions before it, and its own edit.
FIELD = 9
#: Turns whose edits are told apart by one integer; then the best paths so far are ranked and it starts afresh.
BLOCK = 64


def _field(edits: str) -> int:
    return int("".join(str(EDITS.index(e) + 1) for e in edits).ljust(3, "0"), 8)


def _edges(kind: int) -> list[tuple[int, int, int, int]]:
    """The edges of a turn: state before, state after, cost and low digits."""
    found = []
    for before in range(4):
        reached, inserted = before, ""
        while len(inserted) < 3:
            if kind == END:
                if reached in (0, 3):
                    found.append((before, 0, COST["I"] * len(inserted), _field(inserted)))
            else:
                initial, fault = INITIALS[kind // 3], kind % 3
                ways = [("D", reached)]
                if fault != DOOMED:
                    ways += [("K", NEXT[reached][initial])] if initial in NEXT[reached] else []
                    ways += [("R", NEXT[reached][r]) for r in "ua" if r in NEXT[reached]]
                for edit, after in ways:
                    cost = COST["I"] * len(inserted) + COST[edit] + (OPEN_COST if fault == OPEN and edit != "D" else 0)
                    found.append((before, after, cost, _field(inserted + edit)))
            reached, inserted = next(NEXT[reached][r] for r in "ua" if r in NEXT[reached]), inserted + "I"
    return found


EDGES = [_edges(kind) for kind in range(END + 1)]


@functools.lru_cache(1 << 16)
def _least(starts: tuple[int | None, ...], turns: bytes) -> tuple[int | None, ...]:
    """The least weight of a path through ``turns`` to each state; ``starts`` has cost * 4 + rank of the best path before."""
    high, now = FIELD * len(turns), starts
    now = [None if s is None else s << high for s in starts]
    for i, kind in enumerate(turns, 1):
        after: list[int | None] = [None] * 4
        for a, b, cost, field in EDGES[kind]:
            if now[a] is not None:
                weight = now[a] + (cost << high + 2) + (field << high - FIELD * i)
                if after[b] is None or weight < after[b]:
                    after[b] = weight
        now = after
    return tuple(now)


def cheapest_edits(kinds: bytes) -> str:
    """The edits of the cheapest repair of a conversation, given as the kind of each turn."""
    turns, starts, paths = kinds + bytes([END]), (0, None, None, None), [()]
    for at in range(0, len(turns), BLOCK):
        some = turns[at:at + BLOCK]
        high, found = FIELD * len(some), _least(starts, some)
        # Paths to different states differ in an edit, so their order stands whatever follows.
        order = sorted((s for s in range(4) if found[s] is not None), key=lambda s: found[s] & ((4 << high) - 1))
        paths = [(paths[found[s] >> high & 3], f"{found[s] & ((1 << high) - 1):0{3 * len(some)}o}") for s in order]
        starts = tuple(None if w is None else (w >> high + 2) * 4 + order.index(s) for s, w in enumerate(found))
    digits, path = [], paths[0]
    while path:
        digits.append(path[1])
        path = path[0]
    return "".join(reversed(digits)).translate({48: None} | {49 + i: e for i, e in enumerate(EDITS)})


def _assessed(turns: DataFrame) -> DataFrame:
    """Every turn without its text: its place, faults and kind, and how it fits the turn before. Sorted by conversation."""
    text, role = F.coalesce("text", F.lit(" ")), F.coalesce("role", F.lit(" "))
    end = F.substring(F.rtrim(text, F.lit(SPACE_CHARS)), -1, 1)
    slim = turns.select(
        F.col("conv_id").alias("conv"), "turn", role.alias("role"), F.xxhash64(text).alias("k1"), F.xxhash64(F.lit(1), text).alias("k2"),
        (~text.rlike(f"[^{SPACES}]")).alias("blank"), (~end.isin(".", "!", "?")).alias("open"),
    )
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("k1"), F.col("k2")]
    turn = Window.partitionBy("conv").orderBy(*order)
    again = F.row_number().over(Window.partitionBy("conv", "role", "k1", "k2").orderBy(F.col("turn").asc_nulls_first())) > 1
    initial, last = F.substring("role", 1, 1), F.lag("turn").over(turn)
    step = F.concat(F.substring(F.lag("role").over(turn), 1, 1), initial)

    def flag(condition: Column) -> Column:
        return F.coalesce(condition, F.lit(False)).cast("byte")

    fault = F.when(F.col("blank"), "blank").when(F.col("again"), "duplicate").when(F.col("open"), "truncated")
    kind = F.coalesce(F.nullif(F.instr(F.lit(INITIALS[:3]), initial), F.lit(0)), F.lit(4)) - 1
    assessed = slim.repartition("conv").withColumn("again", again).select(
        "conv", F.row_number().over(turn).alias("place"), "role", "k1", "k2", fault.alias("fault"),
        F.when(initial == "", 3).otherwise(kind).alias("kind"), flag(~step.isin("su", "ua", "au")).alias("illegal"),
        F.coalesce(F.greatest(F.col("turn") - last - 1, F.lit(0)), F.lit(0)).cast("long").alias("gap"),
    )
    doomed = F.when(F.col("fault").isin("blank", "duplicate"), DOOMED).when(F.col("fault") == "truncated", OPEN).otherwise(SOUND)
    return assessed.withColumn("kind", (F.col("kind") * 3 + doomed).cast("byte")).sortWithinPartitions("conv", "place")


def _edited(rows: pa.RecordBatch, first: np.ndarray) -> pa.RecordBatch:
    """The edits of whole conversations that start at the rows ``first``."""
    kinds = rows["kind"].to_numpy().tobytes()
    audits = [cheapest_edits(kinds[a:b]) for a, b in zip(first, [*first[1:], len(kinds)])]
    letters, sizes = np.frombuffer("".join(audits).encode(), np.uint8), np.array([len(a) for a in audits])
    begin, of = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(audits)), sizes)
    inserted, stays = letters == ord("I"), letters != ord("D")
    row = np.cumsum(~inserted) - 1
    # User and assistant take turns; an odd number of turns starts with the system's.
    before = np.cumsum(stays) - stays
    before = before - before[begin][of]
    odd = np.bincount(of, stays, len(audits)).astype(np.int64)[of] % 2
    given = pa.array(np.where((before - odd) % 2 == 0, "user", "assistant"), pa.string())
    new = pa.array(inserted | (letters == ord("R")))
    source = pa.array(row, mask=inserted)
    own = {c: rows[c].take(source) for c in ("role", "k1", "k2", "fault", "illegal", "gap")}
    edits = pa.array(letters.view("S1").astype(str), pa.string())
    conv = rows["conv"].take(pa.array(np.asarray(first)[of]))
    arrays = [conv, pa.array(np.arange(len(letters)) - begin[of]), edits, pa.compute.if_else(new, given, own.pop("role")), *own.values()]
    return pa.RecordBatch.from_arrays(arrays, ["conv", "at", "edit", "role", *own])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation at the least cost, in order, with the turns that they give.

    ``turns`` has conv_id, turn, role and text; other columns are left out. A
    conversation's turns are taken by ``turn`` (NULL first; equal ones in a
    fixed order); a NULL role or text counts as one space, and NULL conv_ids
    are one conversation. Blank turns and repeated ones (same role and text)
    are deleted; one whose text does not end in ``.``, ``!`` or ``?`` is
    truncated, which costs extra if it stays.

    Gives one row for each edit: conv_id, ``at`` (from 0), ``edit`` (D delete,
    I insert, K keep, R re-role), ``role`` and ``text`` after it (NULL text if
    deleted, empty if inserted), ``fault`` (blank, duplicate, truncated or
    NULL), ``illegal`` (1 if the role could not follow the one before), ``gap``
    (turn numbers missing before the turn) and ``cost``.

    Texts are not sent to the task that repairs a conversation, which holds
    some 40 bytes for each of its turns.
    """

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            first = np.flatnonzero(batch["place"].to_numpy() == 1)
            if not len(first):
                held.append(batch)
                continue
            rows = pa.concat_batches([*held, batch.slice(0, first[-1])])
            held = [batch.slice(first[-1])]
            if len(rows):
                yield _edited(rows, np.flatnonzero(rows["place"].to_numpy() == 1))
        if held and sum(map(len, held)):
            yield _edited(pa.concat_batches(held), np.array([0]))

    kind = dict(turns.dtypes)["conv_id"]
    edits = _assessed(turns).mapInArrow(
        repair, f"conv {kind}, at long, edit string, role string, k1 long, k2 long, fault string, illegal byte, gap long"
    )
    text = F.coalesce("text", F.lit(" "))
    # A text that stays stands once for each role in its conversation.
    texts = turns.select(F.col("conv_id").alias("c"), F.xxhash64(text).alias("t1"), F.xxhash64(F.lit(1), text).alias("t2"), text.alias("text"))
    texts = texts.groupBy("c", "t1", "t2").agg(F.first("text").alias("text"))
    same = F.col("conv").eqNullSafe(F.col("c")) & (F.col("k1") == F.col("t1")) & (F.col("k2") == F.col("t2")) & (F.col("edit") != "D")
    cost = F.element_at(F.create_map(*(F.lit(x) for e in COST.items() for x in e)), F.col("edit"))
    cost = cost + F.when((F.col("fault") == "truncated") & (F.col("edit") != "D"), OPEN_COST).otherwise(0)
    return edits.join(texts, same, "left").select(
        F.col("conv").alias("conv_id"), "at", "edit", "role", F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text"),
        "fault", F.coalesce("illegal", F.lit(0)).cast("int").alias("illegal"), F.coalesce("gap", F.lit(0)).alias("gap"), cost.alias("cost"),
    )


def summarise_repairs(edits: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, the cost and letters of its edits (``audit``), and its ``messages`` after them."""

    def count(condition: Column) -> Column:
        return F.count(F.when(condition, 1))

    steps = F.sort_array(F.collect_list(F.struct("at", "edit", "role", "text")))
    found = edits.groupBy("conv_id").agg(
        F.sum("gap").alias("gaps"), *(count(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")),
        F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"), steps.alias("steps"),
    )
    stay = F.filter("steps", lambda s: s["edit"] != "D")
    messages = F.transform(stay, lambda s: F.struct(s["role"].alias("role"), s["text"].alias("text")))
    return found.select("*", F.array_join("steps.edit", "").alias("audit"), messages.alias("messages")).drop("steps")
