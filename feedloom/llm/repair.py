"""Repairing conversations so that speakers alternate, with the cheapest edits.

A sound conversation is an optional system turn, then pairs of a user turn and an assistant turn.
Turns may be kept, given another role, deleted or inserted. The cheapest edits follow from the
costs that remain after each turn, computed backwards. Only about the square root of these cost
vectors is stored, at checkpoints; walking forwards recomputes the block between two of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from feedloom.llm.storage import BATCH_BYTES, prepared

WHITE_SPACE = " \t\n\x0b\x0c\r"
DELETE_COST, REROLE_COST, INSERT_COST, TRUNCATED_COST = 4, 3, 3, 3

# States: what the last turn of the repaired conversation was.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
DUE = (USER, USER, ASSISTANT, USER)
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
ENDING = (0, 2 * INSERT_COST, INSERT_COST, 0)
LEGAL = {"su", "ua", "au"}

# A turn's code is one byte: its role's initial and its fault.
INITIALS, SOUND, TRUNCATED, UNUSABLE = "sua-", 0, 1, 2

REPORT = ("conv_id long, n_turns long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "edits string")
EDITED = "conv_id long, position long, edit string, role string, text string"


def moves(code: int, state: int, after: tuple[int, ...]) -> list[tuple[str, int, int]]:
    """What can be done with a turn in a state: (edit, cost up to the end, next state), in ASCII order."""
    initial, fault = INITIALS[code // 3], code % 3
    found = [("D", DELETE_COST + after[state], state)]
    if fault != UNUSABLE:
        extra = TRUNCATED_COST * (fault == TRUNCATED)
        if (state, initial) in KEPT:
            found.append(("K", extra + after[KEPT[state, initial]], KEPT[state, initial]))
        found.append(("R", REROLE_COST + extra + after[DUE[state]], DUE[state]))
    return found


@lru_cache(None)
def costs_before(code: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Cost up to the end from each state before a turn, given the costs after it."""
    costs = [min(cost for _, cost, _ in moves(code, state, after)) for state in range(4)]
    for _ in range(2):
        costs = [min(cost, INSERT_COST + costs[DUE[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


@lru_cache(None)
def relative(costs: tuple[int, ...]) -> tuple[int, tuple[int, ...]]:
    """The least cost, and how much more the other states cost; few such vectors exist."""
    return min(costs), tuple(cost - min(costs) for cost in costs)


@lru_cache(None)
def next_edits(code: int, state: int, after: tuple[int, ...]) -> tuple[str, int]:
    """The ASCII-least cheapest edits up to and with a turn, and the state they lead to."""
    before, edits = costs_before(code, after), ""
    while True:
        options = moves(code, state, after)
        options.insert(1, ("I", INSERT_COST + before[DUE[state]], DUE[state]))
        edit, _, state = next(option for option in options if option[1] == before[state])
        edits += edit
        if edit != "I":
            return edits, state


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """Total cost and edits (D, I, K, R) that repair a conversation; of equal costs the ASCII-least."""
    size = isqrt(len(codes)) + 1
    total, vector, checkpoints = 0, ENDING, []
    for at in range(len(codes) - 1, -1, -1):
        if (at + 1) % size == 0 or at == len(codes) - 1:
            checkpoints.append(vector)
        least, vector = relative(costs_before(codes[at], vector))
        total += least
    total, state, edits = total + vector[START], START, []
    for begin in range(0, len(codes), size):
        block, after = codes[begin : begin + size], [checkpoints.pop()]
        for code in reversed(block[1:]):
            after.append(relative(costs_before(code, after[-1]))[1])
        for code in block:
            more, state = next_edits(code, state, after.pop())
            edits.append(more)
    return total, "".join(edits) + "I" * (ENDING[state] // INSERT_COST)


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def batches_of(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Batches of at most 4,000 rows, or fewer where texts are long."""
    held, size = [], 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)

    for row in rows:
        held.append(row)
        size += len(row[-1])
        if len(held) == 4000 or size > BATCH_BYTES:
            yield batch()
            held, size = [], 0
    if held:
        yield batch()


def ordered_turns(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role and text; nulls are empty strings."""
    words = [F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("role", "text")]
    return turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), *words)


def conversation_reports(turns: DataFrame) -> DataFrame:
    """Faults and cheapest edits of every conversation: one row each.

    Turns are taken in order of turn (nulls first), then role, then text. A turn's fault is the first that
    holds of: blank (white space alone), duplicate (an earlier turn has the same role and text),
    truncated (does not end in a full stop, exclamation or question mark). Blank and duplicate turns
    must go. ``gaps`` counts turn numbers missing between the first and the last; ``illegal`` counts
    neighbours whose roles do not follow each other. ``edits`` has a letter per edit: Keep, Rerole,
    Delete, Insert. Null roles and texts are empty; a null conv_id is a conversation of its own.
    An empty table gives no rows. Other columns are ignored.

    Turns pass through a task in order, and it keeps one byte of each, as ``edits`` does.
    """
    prepared(turns.sparkSession)
    turns = ordered_turns(turns).withColumn("same", F.sha2(F.concat_ws("\0", "role", "text"), 256))
    at = F.coalesce("turn", F.lit(-(1 << 63)))
    repeats = turns.groupBy("conv_id", "same").agg(F.min(at).alias("first"), F.count("*").alias("n")).where("n > 1")
    repeats = repeats.select(F.col("conv_id").alias("c"), F.col("same").alias("s"), "first")
    last = F.substring(F.rtrim("text", F.lit(WHITE_SPACE)), -1, 1)
    marked = turns.join(repeats, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("same") == F.col("s")), "left")
    marked = marked.select("conv_id", "turn", F.substring("role", 1, 1).alias("initial"), last.alias("last"),
                           F.coalesce(at > F.col("first"), F.lit(False)).alias("late"), "same", "role", "text")
    ordered = marked.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def reports() -> Iterator[tuple]:
            for conv_id, group in groupby(rows_of(batches), lambda row: row[0]):
                codes, faults, numbers, illegal = bytearray(), {"blank": 0, "duplicate": 0, "truncated": 0}, [], 0
                n_numbers, before, same_before = 0, None, None
                for _, turn, initial, last, late, same in group:
                    if turn is not None:
                        n_numbers += not numbers or turn != numbers[-1]
                        numbers = [numbers[0] if numbers else turn, turn]
                    fault = ("blank" if not last else "duplicate" if late or same == same_before
                             else "truncated" if last not in ".!?" else None)
                    if fault:
                        faults[fault] += 1
                    illegal += before is not None and before + initial not in LEGAL
                    before, same_before = initial, same
                    kind = SOUND if not fault else TRUNCATED if fault == "truncated" else UNUSABLE
                    codes.append(3 * INITIALS.index(initial if initial and initial in "sua" else "-") + kind)
                gaps = numbers[-1] - numbers[0] + 1 - n_numbers if numbers else 0
                cost, edits = cheapest_edits(bytes(codes))
                yield (conv_id, len(codes), gaps, *faults.values(), illegal, cost, edits)

        yield from batches_of(reports(), schema)

    schema = pa.schema([(field.split()[0], pa.int64()) for field in REPORT.split(", ")[:-1]] + [("edits", pa.string())])
    return ordered.drop("role", "text").mapInArrow(report, REPORT)


def edited_turns(turns: DataFrame, reports: DataFrame) -> DataFrame:
    """Apply the edits of ``conversation_reports`` to the turns they were made for; one row per edit.

    ``position`` counts a conversation's edits from 0. Deleted turns stay with ``edit`` D, so that
    ``edit <> 'D'`` gives the repaired conversations. A conversation's rows follow each other, in
    order, in one partition.
    """
    scripts = reports.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
                             F.col("edits").alias("text"))
    rows = ordered_turns(turns).select("conv_id", F.lit(1).alias("kind"), "turn", "role", "text").unionAll(scripts)
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "kind", "turn", "role", "text")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def edited() -> Iterator[tuple]:
            for conv_id, group in groupby(rows_of(batches), lambda row: row[0]):
                edits, state = next(group)[-1], START
                for position, edit in enumerate(edits):
                    role, text = next(group)[1:] if edit != "I" else ("", "")
                    if edit in "IR":
                        state = DUE[state]
                        role = ROLES[state]
                    elif edit == "K":
                        state = KEPT[state, role[0]]
                    yield conv_id, position, edit, role, text

        yield from batches_of(edited(), schema)

    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("edit", pa.string()), ("role", pa.string()),
                        ("text", pa.string())])
    return ordered.select("conv_id", "role", "text").mapInArrow(apply, EDITED)


def repaired_digests(edited: DataFrame) -> DataFrame:
    """conv_id and repaired_sha256: the digest of each repaired conversation's ``role:text`` lines.

    ``edited`` comes from ``edited_turns``. The digest runs on from turn to turn, so no conversation
    is in memory whole.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[tuple]:
            for conv_id, group in groupby(rows_of(batches), lambda row: row[0]):
                total, joint = hashlib.sha256(), ""
                for _, edit, role, text in group:
                    if edit != "D":
                        total.update(f"{joint}{role}:{text}".encode())
                        joint = "\n"
                yield conv_id, total.hexdigest()

        yield from batches_of(digests(), pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())]))

    return edited.select("conv_id", "edit", "role", "text").mapInArrow(digest, "conv_id long, repaired_sha256 string")
