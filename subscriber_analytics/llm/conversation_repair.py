"""Cheapest repair of broken dialogues by weighted interval parsing.

A sound dialogue is an optional system turn followed by pairs of user and assistant turns, or
nothing at all. Each turn is kept, given another role or deleted, and empty turns may be put in
anywhere. The cheapest edits win, of equally cheap ones those whose initials sort first.

The repair grammar is in Chomsky normal form. Its symbols are pairs of places in the dialogue's
pattern: ``(p, r)`` derives whatever leads from p to r, by rules ``(p, r) -> (p, q) (q, r)``. A
span's cell holds the least (cost, audit) of each symbol, closed under insertions. As a symbol
names the places at both ends, every way to cut a span in two gives the same cell, so each span
is cut once and cells combine bottom-up by span length, whatever the dialogue's size.

That also lets Spark split a long dialogue: turns are range-partitioned in order, each task
parses blocks of bounded size, and only cells are gathered per dialogue. Texts are gathered by
no step here; repaired turns come back block by block.

Turns with equal ``turn`` are ordered by role and text, NULL turns come first. A NULL role or text
counts as one space. Identical rows are counted before they are ordered. An empty table gives
empty results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

#: Places in the pattern: its begin, after the system turn, after a user turn, after an answer.
BEGIN, AFTER_SYSTEM, AFTER_USER, AFTER_ANSWER = PLACES = range(4)
#: Where a turn with this initial leads from each place.
NEXT = {(BEGIN, "s"): AFTER_SYSTEM, (BEGIN, "u"): AFTER_USER, (AFTER_SYSTEM, "u"): AFTER_USER,
        (AFTER_USER, "a"): AFTER_ANSWER, (AFTER_ANSWER, "u"): AFTER_USER}
COMPLETE = (BEGIN, AFTER_ANSWER)
NEIGHBOURS = ("su", "ua", "au")
RENAME_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
#: Turns and characters of text that one block holds at most (a longer text is a block of its own).
BLOCK_TURNS, BLOCK_CHARS = 1024, 4_000_000

#: Least (cost, initials of the edits, places between blocks) of each symbol of the grammar.
Cell = dict[tuple[int, int], tuple[int, str, str]]


def _missing_role(place: int) -> str:
    """The role of an inserted or renamed turn: only one fits."""
    return "assistant" if place == AFTER_USER else "user"


def combine(left: Cell, right: Cell, between_blocks: bool = False) -> Cell:
    """The cell of two neighbouring spans together.

    Equally cheap audits of one span never begin with each other, as any further edit costs
    something, so the least stay least whatever follows them.
    """
    out: Cell = {}
    for (p, q), (cost, audit, path) in left.items():
        for r in PLACES:
            if (q, r) in right:
                more, rest, way = right[q, r]
                found = (cost + more, audit + rest, f"{path}{q}{way}" if between_blocks else "")
                if (p, r) not in out or found < out[p, r]:
                    out[p, r] = found
    return out


def combine_all(cells: list[Cell], between_blocks: bool = False) -> Cell:
    """The cell of all spans in a row, bottom-up by span length."""
    while len(cells) > 1:
        pairs = [combine(*cells[i:i + 2], between_blocks) for i in range(0, len(cells) - 1, 2)]
        cells = pairs + cells[len(pairs) * 2:]
    return cells[0]


def _insertions() -> Cell:
    """What insertions alone lead to, from every place."""
    closure: Cell = {(p, p): (0, "", "") for p in PLACES}
    closure |= {(p, NEXT[p, _missing_role(p)[0]]): (INSERT_COST, "I", "") for p in PLACES}
    for _ in PLACES:
        closure = combine(closure, closure)
    return closure


INSERTIONS = _insertions()


@lru_cache(maxsize=None)
def turn_cell(initial: str, truncated: bool, unwanted: bool) -> Cell:
    """The cell of one turn; blank and duplicate ones are ``unwanted`` and can only go."""
    edits: Cell = {(p, p): (DELETE_COST, "D", "") for p in PLACES}
    if not unwanted:
        extra = TRUNCATED_COST if truncated else 0
        edits |= {(p, NEXT[p, _missing_role(p)[0]]): (RENAME_COST + extra, "R", "") for p in PLACES}
        edits |= {(p, q): (extra, "K", "") for (p, role), q in NEXT.items() if role == initial}
    return combine(combine(INSERTIONS, edits), INSERTIONS)


class Turn(NamedTuple):
    role: str
    text: str
    fault: str | None  #: ``blank``, ``duplicate``, ``truncated`` or None

    @property
    def cell(self) -> Cell:
        return turn_cell(self.role[:1], self.fault == "truncated", self.fault in ("blank", "duplicate"))


def apply_edits(turns: list[Turn], audit: str, place: int) -> list[tuple[str, str]]:
    """(role, text) of the turns that ``audit`` makes of ``turns``, from ``place`` on."""
    out, left = [], iter(turns)
    for edit in audit:
        turn = Turn("", "", None) if edit == "I" else next(left)
        if edit != "D":
            role = turn.role if edit == "K" else _missing_role(place)
            place = NEXT[place, role[:1]]
            out.append((role, turn.text))
    return out


def _struct(**types) -> StructType:
    return StructType([StructField(name, kind) for name, kind in types.items()])


CELL = ArrayType(_struct(begin=LongType(), end=LongType(), cost=LongType(), audit=StringType()))
TURNS = ArrayType(_struct(role=StringType(), text=StringType(), fault=StringType()))
LINES = ArrayType(_struct(role=StringType(), text=StringType()))
BLOCKS = _struct(block=LongType(), cell=CELL, turns=TURNS, blank=LongType(), duplicate=LongType(),
                 truncated=LongType(), illegal=LongType(), first=StringType(), last=StringType())
PARSED = _struct(cost=LongType(), audit=StringType(), illegal=LongType(),
                 parts=ArrayType(_struct(block=LongType(), place=LongType(), audit=StringType())))


def _block_row(number: int, turns: list[Turn]) -> dict:
    cell = combine_all([t.cell for t in turns])
    initials = [t.role[:1] for t in turns]
    return {
        "block": number, "cell": [{"begin": p, "end": q, "cost": c, "audit": a} for (p, q), (c, a, _) in cell.items()],
        "turns": [t._asdict() for t in turns],
        **{fault: sum(t.fault == fault for t in turns) for fault in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in NEIGHBOURS for a, b in zip(initials, initials[1:])),
        "first": initials[0], "last": initials[-1]}


def _parse_blocks(batches: Iterator[pa.RecordBatch], conv_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    """Blocks of dialogues from rows (conversation, role, text, fault, copies) in order."""
    from pyspark.sql.pandas.types import to_arrow_type

    schema = pa.schema([("conv", conv_type), *((f.name, to_arrow_type(f.dataType)) for f in BLOCKS)])
    number = TaskContext.get().partitionId() << 33

    def row(conv, turns: list[Turn]) -> pa.RecordBatch:
        nonlocal number
        number += 1
        return pa.RecordBatch.from_pylist([{"conv": conv, **_block_row(number, turns)}], schema)

    conv, turns, chars = None, [], 0
    for batch in batches:
        done = []
        for r in batch.to_pylist():
            for copy in range(r["copies"]):
                if turns and (r["conv"] != conv or len(turns) == BLOCK_TURNS or chars > BLOCK_CHARS):
                    done.append(row(conv, turns))
                    turns, chars = [], 0
                conv = r["conv"]
                fault = r["fault"] if not copy or r["fault"] == "blank" else "duplicate"
                turns.append(Turn(r["role"], r["text"], fault))
                chars += len(r["text"])
                if len(done) == 256:
                    yield from pa.Table.from_batches(done).combine_chunks().to_batches()
                    done = []
        if done:
            yield from pa.Table.from_batches(done).combine_chunks().to_batches()
    if turns:
        yield row(conv, turns)


@F.arrow_udf(PARSED)
def _parse_dialogues(blocks: pa.Array) -> pa.Array:
    """The cheapest complete repair of each dialogue, from its blocks in order."""
    from pyspark.sql.pandas.types import to_arrow_type

    out = []
    for parts in blocks.to_pylist():
        cells = [{(c["begin"], c["end"]): (c["cost"], c["audit"], "") for c in part["cell"]} for part in parts]
        whole = combine_all(cells, between_blocks=True)
        (cost, audit, path), end = min((whole[BEGIN, q], q) for q in COMPLETE if (BEGIN, q) in whole)
        places = [BEGIN, *map(int, path), end]
        out.append({
            "cost": cost, "audit": audit,
            "illegal": sum(p["illegal"] for p in parts)
            + sum(a["last"] + b["first"] not in NEIGHBOURS for a, b in zip(parts, parts[1:])),
            "parts": [{"block": part["block"], "place": p, "audit": cell[p, q][1]}
                      for part, cell, p, q in zip(parts, cells, places, places[1:])]})
    return pa.array(out, to_arrow_type(PARSED))


@F.arrow_udf(LINES)
def _repaired(turns: pa.Array, audits: pa.Array, places: pa.Array) -> pa.Array:
    from pyspark.sql.pandas.types import to_arrow_type

    rows = zip(turns.to_pylist(), audits.to_pylist(), places.to_pylist())
    return pa.array([[dict(zip(("role", "text"), line)) for line in apply_edits([Turn(**t) for t in ts], a, p)]
                     for ts, a, p in rows], to_arrow_type(LINES))


class Repair(NamedTuple):
    """``report``: faults, cost and audit per conversation. ``turns``: the repaired turns, as
    ``lines`` (role, text) of one ``block`` after another."""

    report: DataFrame
    turns: DataFrame


def _with_faults(turns: DataFrame) -> DataFrame:
    """Distinct rows (``conv``, ``turn``, ``role``, ``text``) with their first ``fault`` and ``copies``.

    A row is a duplicate if the same role and text came at an earlier turn. All but the first of
    its copies are, too.
    """
    rows = turns.groupBy("conv", "turn", "role", "text").agg(F.count(F.lit(1)).cast("int").alias("copies"))
    said = F.sha2(F.to_json(F.struct("role", "text")), 256)
    rows = rows.withColumn("said", said)
    # NULL turns come first, and MIN skips them.
    first = (rows.groupBy(F.col("conv").alias("_conv"), F.col("said").alias("_said"))
             .agg(F.min(F.struct(F.col("turn").isNotNull(), "turn")).alias("first")))
    marked = rows.join(first, F.col("conv").eqNullSafe(F.col("_conv")) & (F.col("said") == F.col("_said")))
    fault = (F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
             .when(~F.col("turn").eqNullSafe(F.col("first.turn")), "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    return marked.select("conv", "turn", "role", "text", fault.alias("fault"), "copies")


def repair(conversations: DataFrame, write: Callable[[DataFrame], DataFrame], conv_col: str = "conv_id",
           turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> Repair:
    """Repair all dialogues of a table with one row per turn.

    ``write`` stores a frame on shared storage and returns it read back.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    filled = lambda c, name: F.coalesce(F.col(c), F.lit(" ")).alias(name)
    rows = _with_faults(conversations.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"),
                                             filled(role_col, "role"), filled(text_col, "text")))
    order = ["conv", "turn", "role", "text"]
    conv = rows.schema["conv"]
    conv_type = to_arrow_type(conv.dataType)
    blocks = write(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                   .select("conv", "role", "text", "fault", "copies")
                   .mapInArrow(lambda batches: _parse_blocks(batches, conv_type), StructType([conv, *BLOCKS])))
    faults = ("blank", "duplicate", "truncated")
    parsed = write(blocks.groupBy("conv").agg(
        *[F.sum(c).alias(c) for c in faults],
        F.array_sort(F.collect_list(F.struct("block", "cell", "illegal", "first", "last"))).alias("blocks"))
        .select("conv", *faults, _parse_dialogues("blocks").alias("best")))
    parts = parsed.select(F.inline("best.parts")).withColumnRenamed("block", "part")
    lines = blocks.join(parts, F.col("block") == F.col("part")).select(
        F.col("conv").alias(conv_col), "block", _repaired("turns", "audit", "place").alias("lines"))
    report = parsed.select(F.col("conv").alias(conv_col), *faults, "best.illegal", "best.cost", "best.audit")
    return Repair(report, lines)
