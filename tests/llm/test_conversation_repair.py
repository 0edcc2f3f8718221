"""Dialogue repair against a shortest-path search over all edits. All turns are invented."""

from __future__ import annotations

import heapq
import random

import pytest

from subscriber_analytics.llm import conversation_repair as cr
from subscriber_analytics.sources.shared import written

SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def store(df):
    return written(df, "test")


def cheapest(turns: list[tuple[str, str]]):
    """(blank, duplicate, truncated, cost, audit, repaired turns) by Dijkstra's algorithm."""
    faults, seen = [], set()
    for turn in turns:
        text = turn[1].strip(" \t\n\v\f\r")
        faults.append("blank" if not text else "duplicate" if turn in seen else None if text[-1] in ".!?" else "truncated")
        seen.add(turn)
    steps = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, at, out = heapq.heappop(heap)
        if i == len(turns) and at in ("", "a"):
            return (*(faults.count(f) for f in ("blank", "duplicate", "truncated")), cost, audit, list(out))
        if (i, at) in done:
            continue
        done.add((i, at))
        options = [(2, "I", i, role, "") for role in ("user", "assistant")]
        if i < len(turns):
            role, text = turns[i]
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, at, out))
            if faults[i] in (None, "truncated"):
                extra = faults[i] == "truncated"
                options += [(extra, "K", i + 1, role, text)]
                options += [(2 + extra, "R", i + 1, other, text) for other in ("user", "assistant")]
        for more, edit, nxt, role, text in options:
            if (at, role[:1]) in steps:
                heapq.heappush(heap, (cost + more, audit + edit, nxt, steps[at, role[:1]], (*out, (role, text))))


def repaired(found: cr.Repair) -> dict:
    lines: dict = {}
    for r in found.turns.orderBy("block").collect():
        lines.setdefault(r["conv_id"], []).extend((t["role"], t["text"]) for t in r["lines"])
    return {r["conv_id"]: (r["blank"], r["duplicate"], r["truncated"], r["cost"], r["audit"], lines[r["conv_id"]])
            for r in found.report.collect()}


@pytest.mark.parametrize("block", [2, 1024])
def test_repairs_are_the_cheapest(spark, monkeypatch, block):
    monkeypatch.setattr(cr, "BLOCK_TURNS", block)
    draw = random.Random(block)
    texts = ["Yes.", "No!", "cut of", " ", "", "Why? \n", "Fine."]
    made = {c: [(draw.choice(["system", "user", "assistant", "tool"]), draw.choice(texts) if draw.random() < 0.5 else f"Line {i}.")
                for i in range(draw.randint(1, 14))] for c in range(80)}
    rows = [(c, i, role, text) for c, turns in made.items() for i, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    found = repaired(cr.repair(spark.createDataFrame(rows, SCHEMA), store))
    assert found == {c: cheapest(turns) for c, turns in made.items()}


def test_a_long_dialogue_is_parsed_in_blocks(spark):
    turns = [("user" if i % 2 else "assistant", f"Line {i}.") for i in range(5000)]
    found = cr.repair(spark.createDataFrame([(1, i, *t) for i, t in enumerate(turns)], SCHEMA), store)
    assert found.turns.count() >= 4
    cost, audit, lines = repaired(found)[1][3:]
    # The answer that opens the dialogue gets an empty question, and the last question an answer.
    assert (cost, audit) == (4, "I" + "K" * 5000 + "I")
    assert [r for r, _ in lines] == ["user", "assistant"] * 2501


def test_odd_rows_have_defined_results(spark):
    rows = [(1, None, None, None), (1, 0, "user", "Hi."), (1, 0, "user", "Hi."), (1, 0, "user", "Hi."), (1, 7, "assistant", "Hm."),
            (2, None, "user", None), (None, 1, "user", "No id."), (None, 2, "assistant", "None.")]
    found = repaired(cr.repair(spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS conv", "2 AS block"), store))
    assert found[1] == (1, 2, 0, 9, "DKDDK", [("user", "Hi."), ("assistant", "Hm.")])
    assert found[2] == (1, 0, 0, 3, "D", [])
    assert found[None] == (0, 0, 0, 0, "KK", [("user", "No id."), ("assistant", "None.")])
    none = cr.repair(spark.createDataFrame([], SCHEMA), store)
    assert none.report.count() == none.turns.count() == 0


def test_every_cut_of_a_span_gives_the_same_cell():
    kinds = [("s", False, False), ("u", True, False), ("a", False, False), ("u", False, True), ("u", False, False), ("x", False, False)]
    cells = [cr.turn_cell(*k) for k in kinds]
    whole = cr.combine_all(cells)
    assert all(cr.combine(cr.combine_all(cells[:i]), cr.combine_all(cells[i:])) == whole for i in range(1, len(cells)))
