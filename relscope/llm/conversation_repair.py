"""Finds faulty rows in conversations and repairs the order of roles at least cost.

Conversations are cut into blocks of turns, so that one of any length is
worked on by many tasks.  A task collapses a block's rows into runs of
equal symbols and finds the cheapest edits for every order of roles in
which the block may begin and end (see ``role_edits``).  The blocks of a
conversation are then chained, and the chosen edits applied to the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relscope.llm.role_edits import ANSWER, CLOSING, DELETE, INSERT, KEEP, NOTHING, STATES, USER, cheapest_edits
from relscope.sources.workspace import materialize

#: Turn numbers that one block of a conversation spans.
BLOCK_TURNS = 4096

_INSERTED_COST = 3
_WHITE = " \t\n\v\f\r"
_OUTPUT_ROWS = 4096
_COUNTS = ["blank", "duplicate", "truncated", "illegal"]
_ROLES = "sua"


class Repair(NamedTuple):
    """``conversations`` has one row for each conversation, ``turns`` the rows that are left."""

    conversations: DataFrame
    turns: DataFrame


def repair_conversations(rows: DataFrame, block_turns: int = BLOCK_TURNS) -> Repair:
    """Find faults in conversations and edit them so that user and assistant take turns.

    ``rows`` has conv_id, turn, role and text; other columns are not read.
    Rows are taken by turn, null turns first, those of one turn by role and
    text.  Null roles and texts count as one space; rows without a
    conv_id make up a conversation of their own.  A row is blank without a
    character other than white space, a duplicate if the conversation had
    its role and text before, and truncated if its last character other
    than white space is none of ``.!?``; only the first of these counts.

    Afterwards roles begin with at most one system row and then alternate
    from user to assistant.  Deleting a row costs 4 and is the only way for
    blank and duplicate ones; a new role or an inserted empty row costs 3,
    and so does every truncated row that stays.

    Columns of ``conversations``: conv_id, gaps (turn numbers missing
    between the least and the greatest), blank, duplicate, truncated,
    illegal (neighbouring roles that may not follow each other), cost, and
    audit: the edits in order, K for keep, R for a new role, D for delete
    and I for insert; of equally cheap ones the first by ASCII.

    Columns of ``turns``: conv_id, block and place (their order), edit,
    role, text.
    """
    kind = rows.schema["conv_id"].dataType.simpleString()
    numbered = materialize(_numbered(rows, block_turns), "conversation-rows")
    last = F.right(F.btrim("text", F.lit(_WHITE)), F.lit(1))
    initial = F.left("role", F.lit(1))
    initial = F.when(initial.isin(*_ROLES), initial).otherwise("o")
    symbol = F.when(last.isin(".", "!", "?"), initial).otherwise(F.upper(initial))
    order = ["conv_id", "block", "turn", "role", "text"]
    symbols = (
        numbered.repartition("conv_id", "block")
        .sortWithinPartitions(*order)
        .select("conv_id", "block", "turn", "copies", "is_first", (last == "").alias("is_blank"), initial.alias("initial"), symbol.alias("symbol"))
    )
    way = "struct<start: int, end: int, cost: long, edits: string>"
    counts = ", ".join(f"{name} long" for name in _COUNTS)
    blocks = symbols.mapInArrow(
        _measure_blocks,
        f"conv_id {kind}, block long, least long, greatest long, turns long, {counts}, first string, last string, ways array<{way}>",
    )
    part = "struct<block: long, start: int, edits: string>"
    chained = blocks.repartition("conv_id").sortWithinPartitions("conv_id", "block")
    chained = materialize(
        chained.mapInArrow(_chain_blocks, f"conv_id {kind}, gaps long, {counts}, cost long, parts array<{part}>"), "conversation-edits"
    )
    parts = chained.select("conv_id", F.explode("parts").alias("part")).select("conv_id", "part.*")
    # A block's edits stand before its rows.
    both = numbered.drop("is_first").unionByName(parts, allowMissingColumns=True)
    both = both.repartition("conv_id", "block").sortWithinPartitions("conv_id", "block", F.col("edits").isNull(), *order[2:])
    turns = both.select("conv_id", "block", "role", "text", "copies", "start", "edits").mapInArrow(
        _apply_edits, f"conv_id {kind}, block long, place long, edit string, role string, text string"
    )
    audit = F.array_join(F.transform("parts", lambda part: part["edits"]), "")
    return Repair(chained.withColumn("audit", audit).drop("parts"), turns)


def _numbered(rows: DataFrame, block_turns: int) -> DataFrame:
    """Distinct rows with their number of copies, their block, and whether the first copy is the first in its conversation."""
    space = F.lit(" ")
    rows = rows.select("conv_id", F.col("turn").cast("long"), F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    rows = rows.groupBy("conv_id", "turn", "role", "text").agg(F.count("*").alias("copies"))
    digest = F.sha2("text", 256)
    # The least turn, null before all others; its rows are joined one to one, however often a text is repeated.
    said = rows.groupBy("conv_id", "role", digest.alias("digest")).agg(F.min(F.struct("turn")).alias("at"))
    said = said.select(F.col("conv_id").alias("c"), F.col("role").alias("r"), "digest", F.col("at.turn").alias("t"))
    same = F.col("conv_id").eqNullSafe(F.col("c")) & F.col("turn").eqNullSafe(F.col("t")) & (F.col("role") == F.col("r"))
    rows = rows.join(said, same & (digest == F.col("digest")), "left")
    block = F.coalesce(F.floor(F.col("turn") / block_turns).cast("long"), F.lit(-(1 << 62)))
    return rows.select("conv_id", block.alias("block"), "turn", "role", "text", "copies", F.col("digest").isNotNull().alias("is_first"))


def _tuples(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows in batches of bounded size."""
    kept, size = [], 0
    for row in rows:
        kept.append(row)
        size += 1 + len(row[-1] or "") // 1024
        if size >= _OUTPUT_ROWS:
            yield _batch(kept, schema)
            kept, size = [], 0
    if kept:
        yield _batch(kept, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def _typed(
    batches: Iterator[pa.RecordBatch], rows: Callable[[Iterator[tuple]], Iterator[tuple]], fields: dict[str, pa.DataType]
) -> Iterator[pa.RecordBatch]:
    """Apply ``rows`` to the rows of all batches; the first column keeps its type, ``fields`` are the others."""
    for first in batches:
        schema = pa.schema([first.schema.field("conv_id"), *fields.items()])
        yield from _batches(rows(_tuples(chain([first], batches))), schema)


_LONG, _TEXT = pa.int64(), pa.string()
_WAY = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", _LONG), ("edits", _TEXT)])
_PART = pa.struct([("block", _LONG), ("start", pa.int32()), ("edits", _TEXT)])


def _legal(before: str, after: str) -> bool:
    return before + after in ("su", "ua", "au")


def _measure_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts and cheapest edits of each block of sorted rows."""

    def measure(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (conv_id, block), group in groupby(rows, itemgetter(0, 1)):
            turns = blank = duplicate = truncated = illegal = 0
            runs, first, before, least, greatest = [], "", "", None, None
            for _, _, turn, copies, is_first, is_blank, initial, symbol in group:
                if turn is not None and turn != greatest:
                    turns, greatest, least = turns + 1, turn, turn if least is None else least
                good = is_first and not is_blank
                blank += copies * is_blank
                duplicate += 0 if is_blank else copies - good
                truncated += good and symbol.isupper()
                illegal += (before != "" and not _legal(before, initial)) + copies - 1
                first, before = first or initial, initial
                for kind, length in ((symbol, int(good)), ("x", copies - good)):
                    if runs and runs[-1][0] == kind:
                        runs[-1] = kind, runs[-1][1] + length
                    elif length:
                        runs.append((kind, length))
            ways = [
                {"start": start, "end": end, "cost": cost, "edits": edits}
                for start in STATES
                for end, (cost, edits) in cheapest_edits(tuple(runs), start).items()
            ]
            yield conv_id, block, least, greatest, turns, blank, duplicate, truncated, illegal, first, before, ways

    numbers = dict.fromkeys(["block", "least", "greatest", "turns", *_COUNTS], _LONG)
    return _typed(batches, measure, numbers | {"first": _TEXT, "last": _TEXT, "ways": pa.list_(_WAY)})


def _chain_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the counts of each conversation's blocks and choose edits for all of them together."""

    def join(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, group in groupby(rows, itemgetter(0)):
            sums, turns, least, greatest, before = [0] * len(_COUNTS), 0, None, None, ""
            # For each order of roles: the cost so far, and the rank of the edits so far among all orders'.
            reached, chosen = {NOTHING: (0, 0)}, []
            for _, block, low, high, distinct, *counts, first, last, ways in group:
                sums = [a + b for a, b in zip(sums, counts, strict=True)]
                sums[-1] += before != "" and not _legal(before, first)
                turns, before = turns + distinct, last
                least, greatest = low if least is None else least, greatest if high is None else high
                best = {}
                for way in ways:
                    if way["start"] in reached:
                        cost, rank = reached[way["start"]]
                        found = cost + way["cost"], rank, way["edits"], way["start"]
                        best[way["end"]] = min(best.get(way["end"], found), found)
                ranks = {edits: rank for rank, edits in enumerate(sorted({found[1:3] for found in best.values()}))}
                reached = {end: (found[0], ranks[found[1:3]]) for end, found in best.items()}
                chosen.append((block, best))
            state = min(reached, key=lambda end: (reached[end][0] + _INSERTED_COST * CLOSING[end], reached[end][1]))
            cost, closing = reached[state][0] + _INSERTED_COST * CLOSING[state], INSERT * CLOSING[state]
            parts = []
            for block, best in reversed(chosen):
                _, _, edits, state = best[state]
                parts.append({"block": block, "start": state, "edits": edits + closing})
                closing = ""
            gaps = 0 if least is None else greatest - least + 1 - turns
            yield conv_id, gaps, *sums, cost, parts[::-1]

    return _typed(batches, join, dict.fromkeys(["gaps", *_COUNTS, "cost"], _LONG) | {"parts": pa.list_(_PART)})


def _apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows that each block's edits leave; the edits stand before the block's rows."""

    def edit(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (conv_id, block), group in groupby(rows, itemgetter(0, 1)):
            *_, state, edits = next(group)
            place = 0

            def answered(kind: str, text: str) -> tuple:
                nonlocal state, place
                state, place = ANSWER[state], place + 1
                return conv_id, block, place, kind, "user" if state == USER else "assistant", text

            at = 0
            for _, _, role, text, copies, _, _ in group:
                for _ in range(copies):
                    while edits[at] == INSERT:
                        yield answered(INSERT, "")
                        at += 1
                    if edits[at] == KEEP:
                        # A system row can only be the first one, and leads to the user as no row does.
                        state, place = state if role[0] == "s" else ANSWER[state], place + 1
                        yield conv_id, block, place, KEEP, role, text
                    elif edits[at] != DELETE:
                        yield answered(edits[at], text)
                    at += 1
            for _ in edits[at:]:
                yield answered(INSERT, "")

    return _typed(batches, edit, {"block": _LONG, "place": _LONG, "edit": _TEXT, "role": _TEXT, "text": _TEXT})
