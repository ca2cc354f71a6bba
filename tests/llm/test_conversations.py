"""Repaired conversations against a search through all edits. All turns are made up."""

from __future__ import annotations

import heapq
import random
from collections import defaultdict

from podium.llm.conversations import BLOCK, cheapest_edits, repair_conversations, summarise_repairs

SPACE = " \t\n\x0b\f\r"
STEP = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}


def search(turns: list[tuple[str, str | None]]) -> tuple[int, str, str]:
    """Cost, edits and text of the best repair, by trying edits in the order of cost and alphabet; ``turns`` has initial and fault."""
    queue = [(0, "", 0, "")]
    while queue:
        cost, audit, i, last = heapq.heappop(queue)
        if i == len(turns) and last in ("", "a"):
            return cost, audit
        for r in "ua":
            if (last, r) in STEP and cost < 2 * len(turns):
                heapq.heappush(queue, (cost + 5, audit + "I", i, r))
        if i < len(turns):
            initial, fault = turns[i]
            heapq.heappush(queue, (cost + 2, audit + "D", i + 1, last))
            extra = 5 if fault == "truncated" else 0
            if fault in (None, "truncated"):
                if (last, initial) in STEP:
                    heapq.heappush(queue, (cost + extra, audit + "K", i + 1, initial))
                for r in "ua":
                    if (last, r) in STEP:
                        heapq.heappush(queue, (cost + extra + 1, audit + "R", i + 1, r))


def faults(turns: list[tuple[str, str]]) -> list[str | None]:
    seen, out = set(), []
    for role, text in turns:
        bare = text.strip(SPACE)
        out.append("blank" if not bare else "duplicate" if (role, text) in seen else None if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def test_repairs_match_a_search(spark):
    rng, rows, convs = random.Random(2), [], defaultdict(list)
    for conv in range(300):
        turn = 0
        for _ in range(rng.randint(1, 7)):
            turn += rng.choice([1, 1, 1, 3])
            role = rng.choice(["user", "assistant", "system", None, "tool", "assistant", "user"])
            text = rng.choice(["Yes.", f"Text {turn}!\n", f"Text {conv}-{turn}?", "cut off", "", None, "\t \n", "Sure. "])
            rows.append((conv, turn, role, text, "left out"))
            convs[conv].append((turn, role or " ", text if text is not None else " "))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, conv string").repartition(7)
    found = {r.conv_id: r for r in summarise_repairs(repair_conversations(turns)).collect()}
    assert found.keys() == convs.keys()
    for conv, every in convs.items():
        spoken, row = [(r, t) for _, r, t in every], found[conv]
        known = faults(spoken)
        cost, audit = search([(r[0], f) for (r, _), f in zip(spoken, known)])
        assert (row.cost, row.audit) == (cost, audit)
        assert (row.blank, row.duplicate, row.truncated) == tuple(known.count(f) for f in ("blank", "duplicate", "truncated"))
        numbers = [t for t, _, _ in every]
        assert row.gaps == max(numbers) - min(numbers) + 1 - len(set(numbers))
        assert row.illegal == sum(a[0][0] + b[0][0] not in ("su", "ua", "au") for a, b in zip(spoken, spoken[1:]))
        left, said = iter(spoken), []
        for edit in audit:
            text = "" if edit == "I" else next(left)[1]
            said += [] if edit == "D" else [text]
        roles = ["system"] * (len(said) % 2) + ["user", "assistant"] * (len(said) // 2)
        assert [(m.role, m.text) for m in row.messages] == list(zip(roles, said))


def test_long_conversations_are_cut_into_blocks():
    rng = random.Random(4)
    for size in (BLOCK - 1, BLOCK, 3 * BLOCK + 5):
        turns = [(rng.choice("sua?"), rng.choice([None, None, None, "truncated", "blank"])) for _ in range(size)]
        kinds = bytes("sua?".index(i) * 3 + {None: 0, "blank": 1, "truncated": 2}[f] for i, f in turns)
        assert cheapest_edits(kinds) == best_path(turns)
    assert len(cheapest_edits(bytes([3, 6]) * 50_000)) == 100_000


def best_path(turns):
    """Edits by plain comparison of cost and text, from the last turn back."""
    after = {"": (0, ""), "a": (0, ""), "u": (5, "I"), "s": (10, "II")}
    for initial, fault in reversed(turns):
        now = {}
        for last in ("", "s", "u", "a"):
            ways, extra = [(after[last][0] + 2, "D" + after[last][1])], 5 if fault == "truncated" else 0
            if fault != "blank":
                ways += [(after[r][0] + c + extra, e + after[r][1]) for e, c, r in (("K", 0, initial), ("R", 1, "u"), ("R", 1, "a")) if (last, r) in STEP]
            now[last] = min(ways)
        for _ in range(2):
            for (last, r) in STEP:
                if r != "s":
                    now[last] = min(now[last], (now[r][0] + 5, "I" + now[r][1]))
        after = now
    return after[""][1]


def test_odd_turns(spark):
    schema = "conv_id string, turn int, role string, text string"
    rows = [(None, None, None, None), (None, 3, "user", "Why?"), (None, 3, "user", "Why?"), ("b", None, "", "Odd."), ("b", None, "user", "x " * 100_000)]
    found = {r.conv_id: r for r in summarise_repairs(repair_conversations(spark.createDataFrame(rows, schema))).collect()}
    assert (found[None].audit, found[None].gaps, found[None].blank, found[None].duplicate, found[None].messages) == ("DDD", 0, 1, 1, [])
    assert (found["b"].audit, found["b"].cost, found["b"].illegal) == ("DD", 4, 1)
    assert summarise_repairs(repair_conversations(spark.createDataFrame([], schema))).count() == 0
