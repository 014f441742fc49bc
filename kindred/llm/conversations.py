"""Repair of conversations whose turns were lost, repeated, cut off or given to the wrong speaker.

A repaired conversation may begin with a system turn, and user and assistant then take turns, the
assistant last. The cheapest edits that lead there are found by dynamic programming over four
states: nothing said yet, and system, user or assistant spoke last. One turn is a matrix of
least costs from state to state, and turns in a row are the min-plus product of their matrices. So

- equal turns in a row are one run, and a run of n takes about log2(n) products of cached powers;
- a conversation of any length is cut into pieces, one for each partition of the sorted turns.
  Each piece is reduced to a matrix on its own. Only the pieces that a border between partitions
  cuts are combined on the driver, at most two for each partition.

The choices are then read forwards, in each piece from the state in which it is entered.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Costs of giving a turn to another speaker, removing it, adding an empty one, and leaving one cut off.
REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
BLANKS = " \t\n\x0b\x0c\r"
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state that a turn of each speaker leads to, from the states in which it may speak.
SPEAKS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}, "": {}}
#: Who has to speak next if it isn't a system turn.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
#: Cost of the turns still to add at the end.
AT_END = (0, 2 * INSERT, INSERT, 0)
LEGAL = ("su", "ua", "au")
TRUNCATED, BLANK = 1, 2
NEVER = 1 << 40

Costs = tuple[int, ...]
Symbol = tuple[str, bool]  # initial of the speaker, or "-" for a turn that has to go; whether it is cut off


def remembered(function: Callable, most: int = 100_000) -> Callable:
    """Keep a function's results by its arguments. Unlike ``functools``' caches, this is sent to tasks with its code."""
    known = {}

    def call(*key):
        if key not in known:
            if len(known) >= most:
                known.clear()
            known[key] = function(*key)
        return known[key]

    return call


def _edits(symbol: Symbol, state: int) -> Iterator[tuple[str, int, int]]:
    """(edit, cost, next state) of what can be done with a turn."""
    speaker, cut_off = symbol
    yield "D", DELETE, state
    if speaker != "-":
        if state in SPEAKS.get(speaker, {}):
            yield "K", CUT_OFF * cut_off, SPEAKS[speaker][state]
        yield "R", REROLE + CUT_OFF * cut_off, NEXT[state]


def _product(a: tuple[Costs, ...], b: tuple[Costs, ...]) -> tuple[Costs, ...]:
    return tuple(tuple(min(a[i][k] + b[k][j] for k in range(4)) for j in range(4)) for i in range(4))


def _before(matrix: tuple[Costs, ...], after: Costs) -> Costs:
    """Least cost from each state before a piece to the end, given those after it."""
    return tuple(min(row[k] + after[k] for k in range(4)) for row in matrix)


@remembered
def _power(symbol: Symbol, exponent: int) -> tuple[Costs, ...]:
    """The matrix of 2^exponent equal turns, with the turns that may be added before each."""
    if exponent:
        half = _power(symbol, exponent - 1)
        return _product(half, half)
    rows = []
    for state in range(4):
        row, added = [NEVER] * 4, 0
        for _ in range(3):  # up to two added turns reach every state that can be reached
            for _, cost, to in _edits(symbol, state):
                row[to] = min(row[to], added + cost)
            state, added = NEXT[state], added + INSERT
        rows.append(tuple(row))
    return tuple(rows)


def _powers(symbol: Symbol, length: int) -> Iterator[tuple[Costs, ...]]:
    return (_power(symbol, k) for k in range(length.bit_length()) if length >> k & 1)


@remembered
def _choose(symbol: Symbol, length: int, after: Costs, state: int) -> tuple[str, int]:
    """The cheapest edits of a run, first in the alphabet among equals, and the state they lead to."""
    costs = [after]
    for _ in range(length):
        costs.append(_before(_power(symbol, 0), costs[-1]))
    edits = []
    while length:
        here, then = costs[length][state], costs[length - 1]
        found = {edit: to for edit, cost, to in _edits(symbol, state) if cost + then[to] == here}
        if "D" not in found and INSERT + costs[length][NEXT[state]] == here:
            edits.append("I")
            state = NEXT[state]
            continue
        edit = min(found)
        edits.append(edit)
        state, length = found[edit], length - 1
    return "".join(edits), state


class Piece(NamedTuple):
    """Turns of one conversation in one partition: runs of equal symbols, and the speakers at both ends."""

    runs: list[tuple[Symbol, int]]
    first: str
    last: str

    def matrix(self) -> tuple[Costs, ...]:
        out = tuple(tuple(0 if i == j else NEVER for j in range(4)) for i in range(4))
        for symbol, length in self.runs:
            for power in _powers(symbol, length):
                out = _product(out, power)
        return out

    def edit(self, state: int, after: Costs) -> tuple[str, int]:
        """The edits from a state, given the costs after the piece, and the state they lead to."""
        costs = [after]
        for symbol, length in reversed(self.runs):
            for power in _powers(symbol, length):
                after = _before(power, after)
            costs.append(after)
        audit = []
        for (symbol, length), after in zip(self.runs, reversed(costs[:-1])):
            least = min(after)  # only differences matter, so that few cases differ
            edits, state = _choose(symbol, length, tuple(c - least for c in after), state)
            audit.append(edits)
        return "".join(audit), state


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, Piece]]:
    """The conversations of a sorted partition, one after the other."""

    def close(parts: list[pa.RecordBatch]) -> tuple[pa.Table, Piece]:
        rows = pa.Table.from_batches(parts)
        speakers = rows["speaker"].to_pylist()
        turns = zip(speakers, rows["fault"].to_pylist(), rows["first"].to_pylist(), rows["times"].to_pylist())
        symbols = []
        for speaker, fault, first, times in turns:
            stays = first and fault != BLANK
            if stays:
                symbols.append(((speaker, fault == TRUNCATED), 1))
            if times > stays:
                symbols.append((("-", False), times - stays))
        return rows, Piece([(s, sum(n for _, n in run)) for s, run in groupby(symbols, key=lambda x: x[0])], speakers[0], speakers[-1])

    held = []
    for batch in batches:
        numbers = batch.column("conversation").flatten()[0].dictionary_encode(null_encoding="encode").indices.to_numpy(zero_copy_only=False)
        edges = [0, *(np.flatnonzero(np.diff(numbers)) + 1).tolist(), batch.num_rows]
        for a, b in zip(edges, edges[1:]):
            if b > a:
                part = batch.slice(a, b - a)
                if held and held[-1].column("conversation")[0] != part.column("conversation")[0]:
                    yield close(held)
                    held = []
                held.append(part)
    if held:
        yield close(held)


class Entry(NamedTuple):
    """How a partition's first conversation is entered, and the costs after its last one."""

    state: int = START
    speaker: str | None = None
    after: Costs = AT_END
    goes_on: bool = False


def _cut_conversations(turns: DataFrame) -> dict[int, Entry]:
    """The entries of all partitions into which or out of which a conversation continues."""

    def ends(batches):
        part, seen = TaskContext.get().partitionId(), None
        for n, (rows, piece) in enumerate(_pieces(batches)):
            seen = (n, str(rows["conversation"][0].as_py()), piece)
            if not n:
                yield row(part, *seen)
        if seen and seen[0]:
            yield row(part, *seen)

    def row(part, n, name, piece):
        flat = [c for costs in piece.matrix() for c in costs]
        return pa.RecordBatch.from_pylist([{"part": part, "n": n, "name": name, "matrix": flat, "first": piece.first, "last": piece.last}], schema)

    schema = pa.schema([("part", pa.int32()), ("n", pa.int64()), ("name", pa.string()), ("matrix", pa.list_(pa.int64())), ("first", pa.string()), ("last", pa.string())])
    found = turns.mapInArrow(ends, "part int, n long, name string, matrix array<long>, first string, last string").collect()
    found.sort(key=lambda r: (r.part, r.n))
    entries: dict[int, Entry] = {}
    after = AT_END
    for here, then in zip(found[-2::-1], found[:0:-1]):
        # ``then`` follows ``here``: the same conversation if it has the same name and begins its partition
        same = here.name == then.name and here.part != then.part
        after = _before(tuple(tuple(then.matrix[i : i + 4]) for i in range(0, 16, 4)), after) if same else AT_END
        if same:
            entries[here.part] = entries.get(here.part, Entry())._replace(after=after, goes_on=True)
            entries[then.part] = entries.get(then.part, Entry())._replace(speaker=here.last)
    if not entries:
        return entries

    def exits(batches):
        part = TaskContext.get().partitionId()
        if part in entries:
            held = None
            for n, (_, piece) in enumerate(_pieces(batches)):
                held = n, piece
            if held:
                # a piece in the middle can be entered in any state
                states = [held[1].edit(s, entries[part].after)[1] for s in range(4)] if not held[0] else [held[1].edit(START, entries[part].after)[1]] * 4
                yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "states": pa.array([states], pa.list_(pa.int32()))})

    state = START
    for r in sorted(turns.mapInArrow(exits, "part int, states array<int>").collect()):
        if entries[r.part].speaker is None:
            state = START
        entries[r.part] = entries[r.part]._replace(state=state)
        state = r.states[state]
    return entries


class Repair(NamedTuple):
    """``report``: one row per conversation. ``turns``: the repaired turns, in the order of ``part`` and ``at``."""

    report: DataFrame
    turns: DataFrame


def repair_conversations(turns: DataFrame, key: str = "conv_id") -> Repair:
    """Find the faults of all conversations and repair each with the cheapest edits.

    ``turns`` has the key, ``turn``, ``role`` and ``text``. Turns are taken by number, those without one
    first, and equal numbers by role and then by a hash of the text. A turn's first fault counts:
    *blank* (no visible character), *duplicate* (role and text stand earlier), *truncated* (no closing
    mark at the end). Blank and duplicate turns go. A null role or text counts as one blank; rows with
    a null key form a conversation. Other columns are ignored.

    The report has ``gaps`` (numbers missing between the least and the largest), ``blank``, ``duplicate``,
    ``truncated``, ``illegal`` (pairs of speakers that can't follow each other), ``cost`` and ``audit``: K for
    each turn kept, R for a new speaker, D for a turn removed, I for an empty one added.
    """
    or_blank = lambda c: F.coalesce(F.col(c), F.lit(" "))
    # structs compare nulls as equal, so null keys and numbers need no care
    rows = turns.select(F.struct(F.col(key).alias("id")).alias("conversation"), F.struct(F.col("turn").cast("long").alias("turn")).alias("turn"), or_blank("role").alias("role"), or_blank("text").alias("text"))
    rows = rows.withColumn("text_id", F.md5(F.col("text").cast("binary")))
    shown = F.rtrim("text", F.lit(BLANKS))
    fault = F.when(shown == "", BLANK).when(~F.right(shown, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(0)
    same = ["conversation", "role", "text_id"]
    narrow = rows.groupBy(*same, "turn").agg(F.count("*").alias("times"), F.max(fault).alias("fault")).checkpoint()
    # only what stands at several numbers needs a look at the others
    several = narrow.groupBy(*same).agg(F.min("turn").alias("earliest"), F.count("*").alias("n")).where("n > 1").drop("n")
    found = narrow.join(several, same, "left").withColumn("first", F.coalesce(F.col("turn") == F.col("earliest"), F.lit(True))).drop("earliest")
    order = ["conversation", "turn", "role", "text_id"]
    found = found.withColumn("speaker", F.left("role", F.lit(1))).repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    entries = _cut_conversations(found)
    kind = found.schema["conversation"].dataType.simpleString()

    def repair(batches):
        part = TaskContext.get().partitionId()
        entry, held = entries.get(part, Entry()), None
        state, speaker = entry.state, entry.speaker
        for rows, piece in _pieces(batches):
            if held:
                yield write(part, *held, Entry(state, speaker))
                state, speaker = START, None
            held = rows, piece
        if held:
            yield write(part, *held, entry._replace(state=state, speaker=speaker))

    def write(part, rows, piece, entry):
        audit, last = piece.edit(entry.state, entry.after)
        audit += "I" * (0 if entry.goes_on else AT_END[last] // INSERT)
        state, speaker = entry.state, entry.speaker
        times = rows["times"].to_numpy()
        cut_off = (rows["fault"].to_numpy() == TRUNCATED).tolist()
        # the row of each edit that isn't an added turn; of equal turns only the first can stay
        owner = iter(np.repeat(np.arange(len(rows)), times).tolist())
        source, roles, cost = [], [], 0
        names = rows["role"].to_pylist()
        for edit in audit:
            row = None if edit == "I" else next(owner)
            if edit == "D":
                cost += DELETE
                continue
            state = SPEAKS[names[row][:1]][state] if edit == "K" else NEXT[state]
            roles.append(names[row] if edit == "K" else "user" if state == USER else "assistant")
            cost += {"K": 0, "R": REROLE, "I": INSERT}[edit] + (row is not None and cut_off[row]) * CUT_OFF
            source.append(row)
        speakers = rows["speaker"].to_pylist()
        follows = [a + b not in LEGAL for a, b in zip([speaker, *speakers] if speaker is not None else speakers, speakers if speaker is not None else speakers[1:])]
        illegal = sum(follows) + int((times - 1).sum())
        rest = [None] * max(len(source) - 1, 0)
        taken = rows.take(pa.array(source or [None], pa.int64()))
        columns = [
            rows["conversation"].take(pa.array([0] * len(taken))), pa.array([part] * len(taken), pa.int32()), pa.array(range(len(taken)), pa.int64()),
            pa.array(roles or [None], pa.string()), taken["text_id"], pa.array([audit, *rest], pa.string()), pa.array([cost, *rest], pa.int64()), pa.array([illegal, *rest], pa.int64()),
        ]
        return pa.table(columns, ["conversation", "part", "at", "role", "text_id", "audit", "cost", "illegal"]).combine_chunks().to_batches()[0]

    edited = found.mapInArrow(repair, f"conversation {kind}, part int, at long, role string, text_id string, audit string, cost long, illegal long").checkpoint()
    pieces = edited.where("audit is not null").groupBy("conversation").agg(
        F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"), F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("part", "audit"))), lambda p: p["audit"]), "").alias("audit")
    )
    stays = F.col("first").cast("int")
    number = F.col("turn.turn")
    counts = found.groupBy("conversation").agg(
        F.coalesce(F.max(number) - F.min(number) + 1 - F.count_distinct(number), F.lit(0)).alias("gaps"),
        F.sum(F.when(F.col("fault") == BLANK, F.col("times")).otherwise(0)).alias("blank"),
        F.sum(F.when(F.col("fault") != BLANK, F.col("times") - stays).otherwise(0)).alias("duplicate"),
        F.sum(F.when(F.col("fault") == TRUNCATED, stays).otherwise(0)).cast("long").alias("truncated"),
    )
    report = counts.join(pieces, "conversation").select(F.col("conversation.id").alias(key), *counts.columns[1:], *pieces.columns[1:])
    texts = rows.groupBy("conversation", "text_id").agg(F.any_value("text").alias("text"))
    repaired = edited.where("role is not null").select("conversation", "part", "at", "role", "text_id").join(texts, ["conversation", "text_id"], "left")
    return Repair(report, repaired.select(F.col("conversation.id").alias(key), "part", "at", "role", F.coalesce("text", F.lit("")).alias("text")))


def conversation_digests(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """(key, sha256) of every conversation written as ``role:text`` lines. Texts stream by; none is held longer than its batch."""
    kind = turns.schema[key].dataType.simpleString()

    def task(batches):
        name, state = None, None
        row = lambda: pa.RecordBatch.from_arrays([pa.array([name], conversation), pa.array([state.hexdigest()])], names=[key, "sha256"])
        for batch in batches:
            conversation = batch.schema.field(key).type
            for id_, role, text in zip(*(batch.column(c).to_pylist() for c in (key, "role", "text"))):
                if state is None or id_ != name:
                    if state:
                        yield row()
                    name, state = id_, sha256()
                else:
                    state.update(b"\n")
                state.update(f"{role}:{text}".encode())
        if state:
            yield row()

    ordered = turns.repartition(key).sortWithinPartitions(key, "part", "at").select(key, "role", "text")
    return ordered.mapInArrow(task, f"`{key}` {kind}, sha256 string")
