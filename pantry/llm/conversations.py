"""Repair the structure of conversations by the cheapest edits.

A sound conversation is an optional system turn and then pairs of a user and an
assistant turn. Blank and repeated turns are always deleted; other turns are kept,
given another role or deleted, and empty turns are inserted, whichever costs least in
all. Of equally cheap repairs the one whose edit letters come first in ASCII is taken.

A dynamic programme over four states (nothing yet, after system, user or assistant)
finds the repair. It works backwards, but keeps the costs only at checkpoints about
every square root of the length; the walk forward works out one block at a time again
and takes the least letter that still leads to the least cost. Turns lie sorted over
the partitions, so a conversation of any length is repaired in parts: each part is
summed up by its least costs between states, and these few numbers link the parts.
"""

from __future__ import annotations

import hashlib
import math
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pantry.session import ensure_checkpoint_dir

SPACE = " \t\n\x0b\f\r"
FAULTS = ("", "blank", "duplicate", "truncated")
RETYPE, DELETE, INSERT, LEFT_TRUNCATED = 1, 2, 5, 5
# States: nothing yet, after a system, a user and an assistant turn. An inserted or retyped turn has the role due next.
DUE = (2, 2, 3, 2)
FOLLOWS = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}, "": {}}
INITIALS = "sua"
# Least cost to end a conversation in each state.
END = (0, 2 * INSERT, INSERT, 0)
NEVER = 1 << 60

Costs = tuple[int, ...]


def _moves(code: int) -> list[list[tuple[str, int, int]]]:
    """For each state, what may be done with a turn: letter, cost and next state, by letter."""
    fault, initial = FAULTS[code >> 2], INITIALS[code & 3:(code & 3) + 1]
    extra = LEFT_TRUNCATED if fault == "truncated" else 0
    out = []
    for state in range(4):
        moves = [("D", DELETE, state)]
        if fault not in ("blank", "duplicate"):
            if state in FOLLOWS[initial]:
                moves.append(("K", extra, FOLLOWS[initial][state]))
            moves.append(("R", RETYPE + extra, DUE[state]))
        out.append(moves)
    return out


MOVES = [_moves(code) for code in range(16)]


def costs_before(code: int, after: Costs) -> Costs:
    """Least cost from before a turn to the end, by state, from the costs after it."""
    costs = [min(cost + after[to] for _, cost, to in moves) for moves in MOVES[code]]
    for _ in range(2):
        costs = [min(cost, INSERT + costs[DUE[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


def repair(codes: bytes, state: int, after: Costs, ends: bool) -> tuple[list[str], int]:
    """The edits of each turn, as letter and new role, and the state at the end.

    `after` are the costs after the last turn; with `ends` the conversation ends there.
    """
    size = math.isqrt(len(codes)) + 1
    blocks = [codes[at:at + size] for at in range(0, len(codes), size)]
    checkpoints = [after]
    for block in reversed(blocks[1:]):
        costs = checkpoints[-1]
        for code in reversed(block):
            costs = costs_before(code, costs)
        checkpoints.append(costs)
    edits = []
    for block in blocks:
        costs = [checkpoints.pop()]
        for code in reversed(block):
            costs.append(costs_before(code, costs[-1]))
        for code in block:
            now, later, made = costs.pop(), costs[-1], ""
            while True:
                tight = [(letter, to) for letter, cost, to in MOVES[code][state] if cost + later[to] == now[state]]
                if INSERT + now[DUE[state]] == now[state] and not (tight and tight[0][0] < "I"):
                    state = DUE[state]
                    made += "I" + INITIALS[state - 1]
                    continue
                letter, state = tight[0]
                made += letter + (INITIALS[state - 1] if letter == "R" else "-")
                break
            edits.append(made)
    while ends and END[state]:
        state = DUE[state]
        edits[-1] += "I" + INITIALS[state - 1]
    return edits, state


@lru_cache(maxsize=100_000)
def _repair_short(codes: bytes) -> list[str]:
    return repair(codes, 0, END, True)[0]


class Piece:
    """The turns of one conversation in one part of the sorted table, and whether they touch its edges."""

    def __init__(self, part: int, conversation, first: bool):
        self.part, self.conversation, self.first, self.last = part, conversation, first, False
        self.places, self.codes = array("q"), bytearray()


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
    piece = None
    for batch in batches:
        columns = (batch.column(c).to_pylist() for c in ("part", "conv_id", "place", "code"))
        for (part, conversation), rows in groupby(zip(*columns), key=lambda row: row[:2]):
            if piece is None or (part, conversation) != (piece.part, piece.conversation):
                if piece:
                    piece.last = piece.part != part
                    yield piece
                piece = Piece(part, conversation, piece is None or piece.part != part)
            for _, _, place, code in rows:
                piece.places.append(place)
                piece.codes.append(code)
    if piece:
        piece.last = True
        yield piece


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and last piece of every part, with the least costs from each state to each, row by row."""
    for piece in _pieces(batches):
        if piece.first or piece.last:
            columns = []
            for end in range(4):
                costs = tuple(0 if state == end else NEVER for state in range(4))
                for code in reversed(piece.codes):
                    costs = tuple(min(c, NEVER) for c in costs_before(code, costs))
                columns.append(costs)
            yield pa.RecordBatch.from_pylist([{"part": piece.part, "first": piece.first, "last": piece.last,
                                               "between": [columns[end][start] for start in range(4) for end in range(4)]}])


def _linked(codes: DataFrame) -> tuple[dict[int, Costs], dict[int, int]]:
    """For conversations that cross parts: the costs after each part that is gone on with, and the state in which each such part begins.

    At most two rows a part reach the driver.
    """
    edges = {}
    ids = codes.groupBy("part").agg(F.min_by(F.struct("conv_id"), "place").alias("head"), F.max_by(F.struct("conv_id"), "place").alias("tail"))
    for row in ids.collect():
        edges[row["part"]] = [row["head"], row["tail"], None, None]
    parts = sorted(edges)
    joined = {a: b for a, b in zip(parts, parts[1:]) if edges[a][1] == edges[b][0]}
    if not joined:
        return {}, {}
    for row in codes.mapInArrow(_sums, "part bigint, first boolean, last boolean, between array<bigint>").collect():
        for at, touches in ((2, row["first"]), (3, row["last"])):
            if touches:
                edges[row["part"]][at] = row["between"]
    after: dict[int, Costs] = {}
    for a in reversed(parts):
        if a in joined:
            b = joined[a]
            whole = edges[b][0] == edges[b][1]  # the part holds one conversation only
            end = after.get(b, END) if whole else END
            between = edges[b][2]
            after[a] = tuple(min(between[4 * start + state] + end[state] for state in range(4)) for start in range(4))

    def exits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in _pieces(batches):
            if piece.last and piece.part in after:
                yield pa.RecordBatch.from_pylist([{"part": piece.part, "exits": [
                    repair(bytes(piece.codes), state, after[piece.part], False)[1] for state in range(4)]}])

    left = {row["part"]: row["exits"] for row in codes.mapInArrow(exits, "part bigint, exits array<bigint>").collect()}
    begins: dict[int, int] = {}
    for a in parts:
        if a in joined:
            begins[joined[a]] = left[a][begins.get(a, 0) if edges[a][0] == edges[a][1] else 0]
    return after, begins


def _edits(codes: DataFrame) -> DataFrame:
    """place, code and edits of every turn."""
    after, begins = _linked(codes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in _pieces(batches):
            goes_on = piece.last and piece.part in after
            begun = piece.first and piece.part in begins
            if goes_on or begun or len(piece.codes) > 64:
                edits, _ = repair(bytes(piece.codes), begins[piece.part] if begun else 0, after[piece.part] if goes_on else END, not goes_on)
            else:
                edits = _repair_short(bytes(piece.codes))
            yield pa.RecordBatch.from_arrays([pa.array(piece.places, pa.int64()), pa.array(list(piece.codes), pa.int32()), pa.array(edits)],
                                             ["place", "code", "edits"])

    return codes.mapInArrow(run, "place bigint, code int, edits string")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per edit of each conversation, in order of place and step.

    `turns` has conv_id, turn, role and text; other columns are ignored. Turns are
    taken by `turn`, nulls first, then role and text. Null roles and texts count as one
    space; rows with a null conv_id form one conversation. A turn is blank without a
    character other than white space, a duplicate if the conversation had its role and
    text before, and truncated if its last such character is not one of .!? (the first
    of these is its fault). Roles are told apart by their first letter, s, u or a.

    Columns: conv_id, turn, place and step (long, int), fault (null if none), edit
    (Delete, Insert, Keep or Rerole), role_before, and role and text after the edit.
    What is left of a conversation are its rows other than Delete.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    filled = lambda name: F.coalesce(F.col(name), F.lit(" ")).alias(name)
    keys = ("conv_id", "turn", "role", "text")
    placed = (turns.select("conv_id", "turn", filled("role"), filled("text")).repartitionByRange("conv_id", "turn").sortWithinPartitions(*keys)
              .withColumn("place", F.monotonically_increasing_id()).checkpoint())
    ending, initial = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1)), F.left("role", F.lit(1))
    # The first turn of each role and text is joined by its place, which no two turns share, so no key is frequent.
    first = (placed.groupBy("conv_id", "role", F.sha2("text", 256).alias("digest")).agg(F.min("place").alias("place"))
             .select("place", F.lit(True).alias("is_first")))
    fault = F.when(F.col("ending") == "", 1).when(F.col("is_first").isNull(), 2).when(~F.col("ending").isin(".", "!", "?"), 3).otherwise(0)
    kind = F.when(F.col("initial") == "s", 0).when(F.col("initial") == "u", 1).when(F.col("initial") == "a", 2).otherwise(3)
    codes = (placed.select("conv_id", "place", ending.alias("ending"), initial.alias("initial")).join(first, "place", "left")
             .select(F.shiftright("place", 33).alias("part"), "conv_id", "place", (fault * 4 + kind).alias("code"))
             .repartition("part").sortWithinPartitions("part", "place").checkpoint())
    steps = F.sequence(F.lit(0), F.shiftright(F.length("edits"), 1) - 1)
    rows = placed.join(_edits(codes), "place").select("*", F.explode(steps).alias("step"))
    letter, due = F.substring("edits", F.col("step") * 2 + 1, F.lit(1)), F.substring("edits", F.col("step") * 2 + 2, F.lit(1))
    inserted = letter == "I"
    names = F.array(*(F.lit(name or None) for name in FAULTS))
    return rows.select(
        "conv_id", F.when(~inserted, F.col("turn")).alias("turn"), "place", "step",
        F.when(~inserted, F.get(names, F.shiftright("code", 2))).alias("fault"),
        F.when(letter == "D", "Delete").when(inserted, "Insert").when(letter == "K", "Keep").otherwise("Rerole").alias("edit"),
        F.when(~inserted, F.col("role")).alias("role_before"),
        F.when(due == "u", "user").when(due == "a", "assistant").otherwise(F.col("role")).alias("role"),
        F.when(inserted, "").otherwise(F.col("text")).alias("text"))


SUMMARY = ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")


def summarise_repairs(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``: what was wrong, what it cost and a digest of the result.

    gaps counts the turn numbers missing between the least and the greatest; illegal,
    the neighbouring turns before repair that no sound conversation has; audit holds
    the first letters of the edits in order. The SHA-256 is over the lines role:text of
    the repaired turns. It can only be taken in order, so one task reads a conversation
    from end to end, holding one turn at a time.
    """
    pairs = {"su", "ua", "au"}

    class Summary:
        def __init__(self, conversation):
            self.conversation, self.digest, self.letters = conversation, hashlib.sha256(), bytearray()
            self.counts = dict.fromkeys((*FAULTS[1:], "illegal", "cost"), 0)
            self.turns: list[int] = []  # least, greatest and number of different turns
            self.before, self.started = None, False

        def add(self, turn, fault, edit, role_before, role, text) -> None:
            self.letters += edit[:1].encode()
            self.counts["cost"] += {"Delete": DELETE, "Insert": INSERT, "Keep": 0, "Rerole": RETYPE}[edit]
            if edit != "Insert":
                if fault:
                    self.counts[fault] += 1
                    self.counts["cost"] += LEFT_TRUNCATED if fault == "truncated" and edit != "Delete" else 0
                if self.before is not None and self.before + role_before[:1] not in pairs:
                    self.counts["illegal"] += 1
                self.before = role_before[:1]
                if turn is not None:
                    self.turns = [self.turns[0], turn, self.turns[2] + (turn != self.turns[1])] if self.turns else [turn, turn, 1]
            if edit != "Delete":
                self.digest.update(f"{chr(10) if self.started else ''}{role}:{text}".encode())
                self.started = True

        def row(self) -> tuple:
            gaps = self.turns[1] - self.turns[0] + 1 - self.turns[2] if self.turns else 0
            return (self.conversation, gaps, *self.counts.values(), self.letters.decode(), self.digest.hexdigest())

    kind = edits.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, " + ", ".join(f"{name} bigint" for name in SUMMARY[1:7]) + ", audit string, repaired_sha256 string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary = None
        for batch in batches:
            done = []
            for conversation, *edit in zip(*(column.to_pylist() for column in batch.columns)):
                if summary is None or conversation != summary.conversation:
                    if summary:
                        done.append(summary.row())
                    summary = Summary(conversation)
                summary.add(*edit)
            if done:
                yield _summaries(done, batch.schema.field("conv_id").type)
        if summary:
            yield _summaries([summary.row()], batch.schema.field("conv_id").type)

    return (edits.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
            .select("conv_id", "turn", "fault", "edit", "role_before", "role", "text").mapInArrow(run, schema))


def _summaries(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    types = [kind, *[pa.int64()] * 6, pa.string(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(column, t) for column, t in zip(zip(*rows), types)], list(SUMMARY))
