"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation has an optional system turn, then pairs of a user and an assistant turn.  The
cheapest edits that lead there are found by dynamic programming over four states (what came last):
keep a turn, delete it, give it another role, or insert an empty turn.  Blank and repeated turns are
always deleted.  Of equally cheap edits, those whose letters sort first are taken.

A conversation may be very long, so its costs aren't kept for every turn.  A first walk goes
backward and notes the costs of all that follows at every turn whose distance from the end is a
square number.  A second walk goes forward, works out the costs between two such notes again, and
emits the edits.  It thus holds about the square root of a conversation's turns at a time.  One
task walks a conversation, as its checksum demands; the turns pass through it, sorted, in batches.

Turns are taken in ascending order, null first; those of one turn number by role, then by a hash of
role and text.  A null role or text counts as one space.  Extra columns are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

START, SYSTEM, USER, ASSISTANT = range(4)  # what came last
FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
DUE = [USER, USER, ASSISTANT, USER]  # the turn to put next
NAMES = {USER: "user", ASSISTANT: "assistant"}
DELETE, REROLE, INSERT, CUT_OFF = 4, 3, 3, 3  # costs; CUT_OFF for every turn that stays and is cut off
AT_END = (0, 2 * INSERT, INSERT, 0)
MUST_GO = ("blank", "duplicate")

Costs = tuple[int, ...]


def choices(state: int, initial: str, fault: str | None, after: Costs) -> list[tuple[int, str, int]]:
    """(cost up to the end, letter, next state) of each edit that deals with a turn."""
    found = [(DELETE + after[state], "D", state)]
    if fault not in MUST_GO:
        extra = CUT_OFF if fault else 0
        found.append((REROLE + extra + after[DUE[state]], "R", DUE[state]))
        if (state, initial) in FOLLOWS:
            state = FOLLOWS[state, initial]
            found.append((extra + after[state], "K", state))
    return found


@lru_cache(maxsize=1 << 16)
def costs_before(initial: str, fault: str | None, after: Costs) -> Costs:
    """Least costs from a turn to the end, by state, given those from the next turn on."""
    costs = [min(choices(state, initial, fault, after))[0] for state in range(4)]
    for _ in range(3):  # turns may be inserted before it
        costs = [min(cost, INSERT + costs[DUE[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


def relative(costs: Costs) -> Costs:
    """Only differences matter to the choice; they have few values, so results are remembered."""
    least = min(costs)
    return tuple(c - least for c in costs)


@lru_cache(maxsize=1 << 16)
def edits(state: int, initial: str, fault: str | None, after: Costs) -> tuple[str, int]:
    """The letters of the edits up to and with a turn, and the next state."""
    before, letters = costs_before(initial, fault, after), ""
    while True:
        _, letter, state = min([*choices(state, initial, fault, after), (INSERT + before[DUE[state]], "I", DUE[state])])
        letters += letter
        if letter != "I":
            return letters, state


def with_faults(turns: DataFrame, id_col: str) -> DataFrame:
    """(conv_id, turn, role, text, key, repeat, fault), each conversation in one task."""
    space = r"\x20\x09-\x0D"
    rows = turns.select(F.col(id_col).alias("conv_id"), F.col("turn").cast("long"), F.coalesce("role", F.lit(" ")).alias("role"),
                        F.coalesce("text", F.lit(" ")).alias("text"))
    rows = rows.withColumn("key", F.sha2(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text"), 256))
    same = Window.partitionBy("conv_id", "key").orderBy("turn")
    fault = (F.when(~F.col("text").rlike(f"[^{space}]"), "blank").when(F.col("repeat") > 1, "duplicate")
             .when(~F.col("text").rlike(rf"[.!?][{space}]*\z"), "truncated"))
    return rows.repartition("conv_id").withColumn("repeat", F.row_number().over(same)).withColumn("fault", fault)


def _noted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The backward walk: adds the costs of all that follows to turns at square distances from the end."""
    conversation, distance, square, costs = object(), 0, 1, AT_END
    for batch in batches:
        notes: list[list[int] | None] = []
        left = []
        columns = [batch.column(c).to_pylist() for c in ("conv_id", "role", "fault")]
        for conv_id, role, fault in zip(*columns, strict=True):
            if conv_id != conversation:
                conversation, distance, square, costs = conv_id, 0, 1, AT_END
            distance += 1
            left.append(distance)
            notes.append(None)
            if distance == square * square:
                notes[-1], square = list(costs), square + 1
            costs = relative(costs_before(role[:1], fault, costs))
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(notes, pa.list_(pa.int32())), pa.array(left, pa.int64())],
                                         [*batch.schema.names, "after", "left"])


def walked(block: list[tuple], state: int) -> Iterator[tuple[list[tuple], int]]:
    """The edited turns of a block of (conv_id, turn, role, text, fault, after), one old turn at a
    time, and the state after each.  The last one's `after` is known."""
    afters = [tuple(block[-1][5])]
    for row in reversed(block[1:]):
        afters.append(relative(costs_before(row[2][:1], row[4], afters[-1])))
    for (conv_id, turn, role, text, fault, _), after in zip(block, reversed(afters), strict=True):
        letters, end = edits(state, role[:1], fault, after)
        found = []
        for letter in letters:
            if letter in "IR":
                state = DUE[state]
            found.append((conv_id, None, letter, None, NAMES[state], "", None) if letter == "I" else
                         (conv_id, turn, letter, role, NAMES[state] if letter == "R" else role, text, fault))
        state = end
        yield found, state


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The forward walk."""
    block: list[tuple] = []
    state, kind = START, None

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kind, strict=True)], REPAIRED)

    for batch in batches:
        kind = kind or [batch.schema.field("conv_id").type, pa.int64(), *[pa.string()] * 5]
        rows, columns = [], [batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "fault", "after", "left")]
        for *row, left in zip(*columns, strict=True):
            block.append(tuple(row))
            if row[5] is None:
                continue
            for found, state in walked(block, state):
                rows += found
            block = []
            if left == 1:  # the conversation ends
                while AT_END[state]:
                    state = DUE[state]
                    rows.append((row[0], None, "I", None, NAMES[state], "", None))
                state = START
        if rows:
            yield table(rows)


REPAIRED = ["conv_id", "turn", "edit", "old_role", "role", "text", "fault"]


def repair(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """The turns (id, turn, role, text) with their edits: conv_id, turn, edit (K keep, D delete, R new
    role, I inserted), old_role, role, text and fault (blank, duplicate, truncated or null).
    A conversation's rows follow one another in its new order."""
    rows = with_faults(turns, id_col)
    back = [F.col("conv_id"), F.col("turn").desc_nulls_last(), *[F.col(c).desc() for c in ("role", "key", "repeat")]]
    kind = rows.schema["conv_id"].dataType.simpleString()
    columns = "turn long, role string, text string, key string, repeat int, fault string, after array<int>, left long"
    noted = rows.sortWithinPartitions(*back).mapInArrow(_noted, f"conv_id {kind}, {columns}")
    return noted.sortWithinPartitions("conv_id", "turn", "role", "key", "repeat").mapInArrow(
        _repaired, f"conv_id {kind}, turn long, edit string, old_role string, role string, text string, fault string")


class Summary:
    """What `summaries` says of one conversation."""

    def __init__(self, conv_id):
        self.conv_id, self.audit, self.hash, self.empty = conv_id, [], sha256(), True
        self.counts = dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal", "cost"), 0)
        self.turn = self.initial = None

    def add(self, turn: int | None, edit: str, old_role: str | None, role: str, text: str, fault: str | None) -> None:
        self.audit.append(edit)
        self.counts["cost"] += {"D": DELETE, "R": REROLE, "I": INSERT, "K": 0}[edit]
        if edit != "D":
            self.counts["cost"] += CUT_OFF if fault else 0
            self.hash.update(("" if self.empty else "\n").encode() + f"{role}:{text}".encode())
            self.empty = False
        if edit == "I":
            return
        if fault:
            self.counts[fault] += 1
        if turn is not None:
            self.counts["gaps"] += 0 if self.turn is None else max(0, turn - self.turn - 1)
            self.turn = turn
        if self.initial is not None and self.initial + old_role[:1] not in ("su", "ua", "au"):
            self.counts["illegal"] += 1
        self.initial = old_role[:1]

    def row(self) -> tuple:
        return self.conv_id, *self.counts.values(), "".join(self.audit), self.hash.hexdigest()


def summaries(repaired: DataFrame) -> DataFrame:
    """One row per conversation of `repair`'s result, which must come straight from there, in its
    order: the turn numbers missing between its first and last, its faults, its illegal successions
    of roles before the repair, the edits with their cost, and a checksum of the repaired turns."""
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        one, kind = None, None
        for batch in batches:
            kind, done = batch.schema.field("conv_id").type, []
            for conv_id, *row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if one is None or conv_id != one.conv_id:
                    done += [one.row()] if one else []
                    one = Summary(conv_id)
                one.add(*row)
            if done:
                yield table(done, kind)
        if one:
            yield table([one.row()], kind)

    def table(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        kinds = [kind, *[pa.int64()] * 6, pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    kind = repaired.schema["conv_id"].dataType.simpleString()
    return repaired.mapInArrow(run, f"conv_id {kind}, " + ", ".join(f"{n} long" for n in names[1:7]) + ", audit string, repaired_sha256 string")
