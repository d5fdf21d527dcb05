"""Removing long strings that an earlier document has too, found with suffix arrays.

A string of ``size`` bytes is sent, with its neighbours, to the part that its anchor names: the least
hash among the short strings in it. Equal strings have equal anchors, so they meet. Strings whose anchor
no other document has cannot repeat and stay behind. Each part sorts the suffixes of what it got in two
stages: those smaller than their successor directly, all others by scanning the buckets of their
first bytes in order. Equal strings are then neighbours with a common prefix of ``size`` bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, types as T

from feedloom.llm import blocks
from feedloom.llm.blocks import Sums, Texts, held, received
from feedloom.llm.storage import prepared

ANCHOR = 16
SORTED_BYTES = 1 << 20
END = 255  # a byte that no UTF-8 text has, and larger than all that it has
PIECES = "part long, block long, number binary, anchor binary, first_id binary, last_id binary, length binary, text binary"
RUNS = "block long, number binary, start binary, length binary, first_id binary"


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... of every range, one after another."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


@dataclass
class Pieces:
    """Runs of neighbouring strings of a block with one anchor; ``distinct`` numbers their contents."""

    anchor: np.ndarray
    start: np.ndarray
    n: np.ndarray
    text: np.ndarray
    distinct: np.ndarray
    example: np.ndarray


def pieces(texts: Texts, size: int) -> Pieces:
    sums, n = Sums(blocks.LETTERS[texts.bytes]), len(texts.bytes)
    if n < size:
        return Pieces(*([np.empty(0, np.uint64)] + [np.empty(0, np.int64)] * 5))
    at = np.arange(n - ANCHOR + 1)
    least, width = sums.hashes(at, at + ANCHOR), 1
    wanted = size - ANCHOR + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    starts = ranges(texts.starts, np.maximum(texts.sizes - size + 1, 0))
    text = np.repeat(np.arange(len(texts.sizes)), np.maximum(texts.sizes - size + 1, 0))
    anchor = least[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    length = np.diff(np.append(first, len(starts)))
    names = sums.hashes(starts[first], starts[first] + length + size - 1)
    _, example, distinct = np.unique(names, return_index=True, return_inverse=True)
    return Pieces(anchor[first], starts[first], length, text[first], distinct, example)


def suffix_order(text: np.ndarray, wanted: np.ndarray, size: int) -> np.ndarray:
    """The positions ``wanted`` of ``text`` in ascending order of the ``size`` bytes from there.

    ``text`` ends with END and 7 + size bytes to spare. Pieces in it end with END as well.
    """
    n = len(text) - size - 7
    rises = np.append(text[: n - 1] < text[1:n], True)
    turns = np.flatnonzero(np.append(text[: n - 1] != text[1:n], True))
    smaller = rises[turns][np.searchsorted(turns, np.arange(n))]  # than the suffix after it
    # A position not sorted directly needs those after it, up to one that is.
    direct = np.flatnonzero(smaller)
    until = direct[np.searchsorted(direct, wanted)]
    change = np.zeros(n + 1, np.int32)
    np.add.at(change, wanted, 1)
    np.add.at(change, until + 1, -1)
    needed = np.cumsum(change)[:n] > 0

    # Stage one: sort the suffixes that are smaller than their successors, eight bytes at a time.
    words = np.ndarray(len(text) - 7, ">u8", text.tobytes(), strides=(1,))
    direct = direct[needed[direct]]
    direct = direct[np.lexsort([words[direct + at].astype(np.uint64) for at in range(0, size, 8)][::-1])]

    # Stage two: scan the buckets of first bytes in order; each suffix places the one before it.
    cuts = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    order = []
    for byte in range(256):
        placed = np.concatenate(waiting[byte]) if waiting[byte] else np.empty(0, np.int64)
        bucket = []
        while len(placed):
            bucket.append(placed)
            before = placed[placed > 0] - 1
            placed = before[needed[before] & ~smaller[before] & (text[before] == byte)]
        bucket.append(direct[cuts[byte] : cuts[byte + 1]])
        bucket = np.concatenate(bucket)
        order.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[needed[before] & ~smaller[before] & (text[before] > byte)]
        before = before[np.argsort(text[before], kind="stable")]
        for group in np.split(before, np.flatnonzero(np.diff(text[before])) + 1) if len(before) else []:
            waiting[text[group[0]]].append(group)
    order = np.concatenate(order)
    asked = np.zeros(n, bool)
    asked[wanted] = True
    return order[asked[order]]


def same_as_before(text: np.ndarray, order: np.ndarray, size: int) -> np.ndarray:
    """Whether each suffix has a common prefix of ``size`` bytes with the one before it in order."""
    words = np.ndarray(len(text) - 7, ">u8", text.tobytes(), strides=(1,))
    same = np.ones(len(order), bool)
    same[:1] = False
    for at in [*range(0, size - 7, 8), size - 8]:
        here = words[order + at]
        same[1:] &= here[1:] == here[:-1]
    return same


def earliest(sent: np.ndarray, begin: np.ndarray, length: np.ndarray, low: np.ndarray, high: np.ndarray,
             size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The smallest id that has each string of some pieces, as runs: piece, start in it, length, id.

    Pieces begin at ``begin`` in ``sent``. Runs whose id is not below the piece's largest, ``high``, are left out.
    """
    sizes = length + size - 1
    text = np.full(int(sizes.sum()) + len(sizes) + size + 7, END, np.uint8)
    starts = np.cumsum(sizes + 1) - sizes - 1
    text[ranges(starts, sizes)] = sent[ranges(begin, sizes)]
    wanted, piece = ranges(starts, length), np.repeat(np.arange(len(length)), length)
    order = suffix_order(text, wanted, size)
    place = np.empty(len(text), np.int64)
    place[wanted] = np.arange(len(wanted))
    place = place[order]
    groups = np.flatnonzero(~same_as_before(text, order, size))
    least = np.minimum.reduceat(low[piece[place]], groups)
    first = np.empty(len(wanted), np.int64)
    first[place] = np.repeat(least, np.diff(np.append(groups, len(order))))
    new = np.ones(len(wanted), bool)
    new[1:] = (first[1:] != first[:-1]) | (piece[1:] != piece[:-1])
    at = np.flatnonzero(new)
    runs = np.diff(np.append(at, len(wanted)))
    useful = first[at] < high[piece[at]]
    at, runs = at[useful], runs[useful]
    return piece[at], wanted[at] - starts[piece[at]], runs, first[at]


def packed(values: np.ndarray) -> bytes:
    """An array made small for the way between tasks."""
    return zstandard.compress(values.tobytes(), 1)


def unpacked(column: pa.ChunkedArray, kind: type = np.int64) -> np.ndarray:
    """The values of all packed arrays in a column."""
    return np.frombuffer(b"".join(map(zstandard.decompress, column.to_pylist())), kind)


def without_earlier(docs: DataFrame, size: int = 50) -> DataFrame:
    """Remove every byte that lies in a string of ``size`` bytes which also starts in a document of smaller doc_id.

    Texts are UTF-8; strings are judged on the input, overlaps count, and none reaches from one
    document into another. Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs) and
    ``kept``, the bytes left, which may split a character. A null text is empty. A null
    doc_id counts as larger than all others; rows with equal ids keep what only they share.
    Other columns are ignored. ``size`` is at least ANCHOR.
    """
    prepared(docs.sparkSession)
    dealt, n_blocks = blocks.dealt_to_blocks(docs.select("doc_id", "text"))
    n_parts = n_blocks // 8 + 1

    def send_anchors(table: pa.Table) -> pa.Table:
        return blocks.sent(table["_block"][0].as_py(), pieces(Texts(table), size).anchor, n_parts)

    def send_pieces(table: pa.Table, told: pa.Table) -> pa.Table:
        rows = []
        if table.num_rows:
            texts = Texts(table)
            found, block = pieces(texts, size), table["_block"][0].as_py()
            ids = texts.ids[found.text]
            order = np.lexsort((ids, found.anchor))
            anchor, first = np.unique(found.anchor[order], return_index=True)
            last = np.append(first[1:], len(order)) - 1
            local = anchor[ids[order][first] != ids[order][last]] if len(order) else anchor
            n = len(found.example)
            low, high = np.full(n, np.iinfo(np.int64).max), np.full(n, np.iinfo(np.int64).min)
            np.minimum.at(low, found.distinct, ids)
            np.maximum.at(high, found.distinct, ids)
            number = np.flatnonzero(held(found.anchor[found.example], received(told)) | held(found.anchor[found.example], local))
            part = (blocks.mix(found.anchor[found.example[number]]) % np.uint64(n_parts)).astype(np.int64)
            number, part = number[np.argsort(part, kind="stable")], np.sort(part)
            for group in np.split(np.arange(len(part)), np.flatnonzero(np.diff(part)) + 1) if len(part) else []:
                mine = number[group]
                start, length = found.start[found.example[mine]], found.n[found.example[mine]]
                anchors = (found.anchor[found.example[mine]] >> np.uint64(32)).astype(np.uint32).tobytes()
                rows.append((int(part[group[0]]), block, packed(mine), anchors, packed(low[mine]), packed(high[mine]), packed(length),
                             packed(texts.bytes[ranges(start, length + size - 1)])))
        kinds = [pa.int64()] * 2 + [pa.binary()] * 6
        columns = zip(*rows) if rows else [[]] * 8
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)],
                        names=["part", "block", "number", "anchor", "first_id", "last_id", "length", "text"])

    def sort(table: pa.Table) -> pa.Table:
        """Find, for every string sent, the smallest id that has it; answer with runs of equal ids.

        Pieces are sorted some at a time, those of one anchor together, which bounds the arrays.
        """
        number, low, high, length = (unpacked(table[name]) for name in ("number", "first_id", "last_id", "length"))
        anchor = np.frombuffer(b"".join(table["anchor"].to_pylist()), np.uint32)
        text = unpacked(table["text"], np.uint8)
        starts = np.cumsum(length + size - 1) - length - size + 1
        turn = blocks.mix(anchor.astype(np.uint64)) % np.uint64(len(text) // SORTED_BYTES + 1)
        order = np.argsort(turn, kind="stable")
        some = np.split(order, np.flatnonzero(np.diff(turn[order])) + 1)
        found = [(mine[piece], *runs) for mine in some
                 for piece, *runs in [earliest(text, starts[mine], length[mine], low[mine], high[mine], size)]]
        piece, start, runs, first = (np.concatenate(column) for column in zip(*found))
        of = np.repeat(np.arange(table.num_rows), [len(x) // 4 for x in table["anchor"].to_pylist()])[piece]
        order = np.argsort(of, kind="stable")
        cuts = np.searchsorted(of[order], np.arange(table.num_rows + 1))
        columns = [column[order] for column in (number[piece], start, runs, first)]
        told = [i for i in range(table.num_rows) if cuts[i] < cuts[i + 1]]
        return pa.table([table["block"].take(pa.array(told, pa.int64())),
                         *(pa.array([packed(c[cuts[i] : cuts[i + 1]]) for i in told], pa.binary()) for c in columns)],
                        names=["block", "number", "start", "length", "first_id"])

    def remove(table: pa.Table, told: pa.Table) -> pa.Table:
        texts = Texts(table)
        found = pieces(texts, size)
        number, start, length, first = (unpacked(told[name]) for name in ("number", "start", "length", "first_id"))
        order = np.argsort(number, kind="stable")
        low, high = (np.searchsorted(number[order], found.distinct, side) for side in ("left", "right"))
        run, place = order[ranges(low, high - low)], np.repeat(np.arange(len(low)), high - low)
        earlier = first[run] < texts.ids[found.text[place]]
        run, place = run[earlier], place[earlier]
        begin = found.start[place] + start[run]
        change = np.zeros(len(texts.bytes) + size + 1, np.int64)
        np.add.at(change, begin, 1)
        np.add.at(change, begin + length[run] + size - 1, -1)
        gone = np.cumsum(change)[: len(texts.bytes)] > 0
        rises = np.append(gone[:1], gone[1:] & ~gone[:-1])
        rows = []
        for i, (a, n) in enumerate(zip(texts.starts.tolist(), texts.sizes.tolist())):
            lost = gone[a : a + n]
            left = texts.bytes[a : a + n][~lost].tobytes() if lost.any() else texts.texts[i]
            rows.append((n, int(lost.sum()), int(rises[a : a + n].sum()), left))
        kinds = [pa.int64()] * 3 + [pa.binary()]
        return pa.table([texts.table["doc_id"], *(pa.array(c, k) for c, k in zip(zip(*rows) if rows else [[]] * 4, kinds))],
                        names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    anchors = dealt.groupBy("_block").applyInArrow(send_anchors, blocks.KEYS)
    sent = blocks.visited(dealt, blocks.common(anchors), send_pieces, PIECES)
    runs = sent.groupBy("part").applyInArrow(sort, RUNS)
    fields = [T.StructField("doc_id", docs.schema["doc_id"].dataType), *(T.StructField(n, T.LongType()) for n in
              ("n_bytes", "n_removed", "n_spans")), T.StructField("kept", T.BinaryType())]
    return blocks.visited(dealt, runs, remove, T.StructType(fields))
