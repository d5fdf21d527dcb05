"""Chat training text: conversations as marked turns, assembled column-wise in one buffer per batch.

A turn is ``<|role|>`` + role + newline, then its text, then ``<|end|>`` + newline. Inside roles and
texts, one more backslash goes between every ``<`` and ``|`` that only backslashes separate, so no text
can forge a marker and reading restores every character.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from feedloom.llm.storage import prepared

OPEN, NEWLINE, CLOSE = b"<|role|>", b"\n", b"<|end|>\n"
SEGMENT = ("conv_id long, segment long, n_turns long, text string, loss_starts array<long>, loss_ends array<long>")
ESCAPED = re.compile(r"<(\\*)\|")
MASKED = re.compile(r"<(\\*)\\\|")
TURN = re.compile(r"<\|role\|>(.*?)<\|end\|>\n", re.S)


def escaped(text: str) -> str:
    """Put one more backslash between every ``<`` and ``|`` that only backslashes separate."""
    return ESCAPED.sub(r"<\1\\|", text) if "|" in text else text


def unescaped(text: str) -> str:
    return MASKED.sub(r"<\1|", text) if "|" in text else text


def role_line(role: str) -> str:
    """The role on one line, with line breaks and backslashes written as escapes."""
    return escaped(role.replace("\\", "\\\\").replace("\n", "\\n"))


def read_role(line: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescaped(line))


def assemble(roles: list[str], texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The turns' bytes in one buffer, and each turn's text span (start, end) in it.

    Every turn has five segments: marker, role, newline, text, marker. Their lengths give cumulative
    offsets; the constant segments are scattered by index, and roles and texts are copied from
    Arrow's own value buffers.
    """
    role_array, text_array = pa.array(roles, pa.large_binary()), pa.array(texts, pa.large_binary())
    offsets = [np.frombuffer(a.buffers()[1], np.int64, len(a) + 1) for a in (role_array, text_array)]
    values = [np.frombuffer(a.buffers()[2] or b"", np.uint8) for a in (role_array, text_array)]
    lengths = np.empty((len(roles), 5), np.int64)
    lengths[:] = len(OPEN), 0, len(NEWLINE), 0, len(CLOSE)
    lengths[:, 1], lengths[:, 3] = np.diff(offsets[0]), np.diff(offsets[1])
    ends = np.cumsum(lengths.ravel()).reshape(-1, 5)
    starts = ends - lengths
    out = np.empty(int(ends[-1, -1]) if len(roles) else 0, np.uint8)
    for column, constant in ((0, OPEN), (2, NEWLINE), (4, CLOSE)):
        out[starts[:, column, None] + np.arange(len(constant))] = np.frombuffer(constant, np.uint8)
    for column, at, value in ((1, offsets[0], values[0]), (3, offsets[1], values[1])):
        shift = np.repeat(starts[:, column] - at[:-1], lengths[:, column])
        out[np.arange(at[0], at[-1]) + shift] = value[at[0] : at[-1]]
    return out, np.column_stack([starts[:, 3], ends[:, 3], ends[:, 4]])


def formatted_chats(turns: DataFrame) -> DataFrame:
    """Format conversations for training; the loss falls on what assistants say.

    ``turns`` has conv_id, turn, role and text. Turns are taken in order of turn, then role, then
    text, repeats included; a null role or text is empty, a null conv_id is a conversation of its
    own, and null turns come first. Each output row is a segment of a conversation: as many whole
    turns as one batch held. Short conversations have one segment; the segments of a long one
    follow each other, in order, in one partition, so no task holds a whole conversation.
    loss_starts and loss_ends are code point positions in ``text``, one pair per assistant turn.
    """
    prepared(turns.sparkSession)

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, segment = (), 0
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, roles = batch.column("conv_id").to_pylist(), batch.column("role").to_pylist()
            texts = [escaped(text) for text in batch.column("text").to_pylist()]
            out, spans = assemble([role_line(role).encode() for role in roles], [text.encode() for text in texts])
            points = np.append(0, np.cumsum((out & 0xC0) != 0x80))
            cuts = [0, *(i for i in range(1, len(ids)) if ids[i] != ids[i - 1]), len(ids)]
            rows = []
            for a, b in zip(cuts, cuts[1:]):
                segment = segment + 1 if last == (ids[a],) else 0
                last, begin = (ids[a],), int(spans[a - 1, 2]) if a else 0
                loss = [i for i in range(a, b) if roles[i] == "assistant"]
                rows.append({
                    "conv_id": ids[a], "segment": segment, "n_turns": b - a,
                    "text": out[begin : spans[b - 1, 2]].tobytes().decode(),
                    "loss_starts": (points[spans[loss, 0]] - points[begin]).tolist(),
                    "loss_ends": (points[spans[loss, 1]] - points[begin]).tolist()})
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("conv_id", pa.int64()), ("segment", pa.int64()), ("n_turns", pa.int64()), ("text", pa.string()),
                        ("loss_starts", pa.list_(pa.int64())), ("loss_ends", pa.list_(pa.int64()))])
    text = [F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("role", "text")]
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), *text)
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(render, SEGMENT)


def parsed_turns(text: str) -> list[tuple[str, str]]:
    """The (role, text) turns that a formatted text holds."""
    return [(read_role(role), unescaped(said)) for role, _, said in (m.partition("\n") for m in TURN.findall(text))]


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back, as they come from ``formatted_chats``; one row of digests each.

    Digests run on from segment to segment, so that a long conversation is never in memory whole.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_row = None

        def closed() -> pa.RecordBatch:
            row = open_row | {k: open_row[k].hexdigest() for k in ("turns_sha256", "loss_sha256")}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            for row in batch.to_pylist():
                if open_row is None or row["segment"] == 0:
                    if open_row:
                        yield closed()
                    open_row = {"conv_id": row["conv_id"], "n_turns": 0, "turns_sha256": hashlib.sha256(), "loss_chars": 0,
                                "loss_sha256": hashlib.sha256(), "formatted_chars": 0}
                for role, said in parsed_turns(row["text"]):
                    open_row["n_turns"] += 1
                    open_row["turns_sha256"].update(f"{role}\n{said}\n".encode())
                for a, b in zip(row["loss_starts"], row["loss_ends"]):
                    said = unescaped(row["text"][a:b])
                    open_row["loss_chars"] += len(said)
                    open_row["loss_sha256"].update(said.encode())
                open_row["formatted_chars"] += len(row["text"])
        if open_row:
            yield closed()

    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    return formatted.mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                      "loss_sha256 string, formatted_chars long")
