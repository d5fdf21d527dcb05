"""Blocks of texts, and the exchange of keys between them.

Finding what texts share takes a few visits to all texts. They are dealt to blocks of a few megabytes
once; each visit handles a block with numpy. In between, blocks send keys (64-bit hashes) to parts by
key range, and a part tells each block which of its keys other blocks have too. A block sends a key
once, however often it holds it, so very frequent keys do not pile up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

BLOCK_BYTES = 3 << 19
KEYS = "part long, block long, keys binary"
BASE = 0x9E3779B97F4A7C15


def dealt_to_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """The documents with a ``_block`` column, together by block, and the number of blocks.

    A block's number follows from the row alone, so a lost task finds the same blocks again.
    """
    size = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    n_blocks = size // block_bytes + 1
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks)).alias("_block")
    return docs.select("*", block).repartition(n_blocks // 3 + 1, "_block"), n_blocks


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values over all 64 bits; different values stay different."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


# Sums are taken modulo two primes. Modulo a power of two, as integers wrap, some long patterns would cancel.
FIELDS = (((1 << 31) - 1, 1_046_527_817), ((1 << 31) - 19, 1_530_244_091))
_POWERS: dict[tuple[int, int], np.ndarray] = {}


def powers(base: int, prime: int, n: int) -> np.ndarray:
    """base ** i modulo ``prime``, for i below ``n`` at least; kept for the next block."""
    found = _POWERS.get((base, prime))
    if found is None or len(found) < n:
        row = lambda step, size: np.array([pow(step, i, prime) for i in range(size)], np.uint64)
        large = row(pow(base, 4096, prime), n // 4096 + 1)[:, None] * row(base, 4096) % np.uint64(prime)
        found = _POWERS[base, prime] = large.ravel().astype(np.uint32)
    return found


class Sums:
    """Hashes of any slices of a sequence, from running sums of its scattered values."""

    def __init__(self, values: np.ndarray):
        self.sums = [np.zeros(len(values) + 1, np.uint64) for _ in FIELDS]
        for (prime, base), sums in zip(FIELDS, self.sums):
            np.cumsum(values % np.uint64(prime) * powers(base, prime, len(values))[: len(values)] % np.uint64(prime), out=sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        found = (ends - starts).astype(np.uint64)
        for (prime, base), sums in zip(FIELDS, self.sums):
            back = powers(pow(base, -1, prime), prime, len(sums))
            found = mix(found ^ ((sums[ends] - sums[starts]) % np.uint64(prime) * back[starts] % np.uint64(prime)) << np.uint64(32))
        return found


LETTERS = mix(np.arange(1, 257, dtype=np.uint64))


class Texts:
    """A block's texts, one after another with a byte between them, in order of id and text."""

    def __init__(self, table: pa.Table):
        order = pc.sort_indices(table.select(["doc_id", "text"]), [("doc_id", "ascending"), ("text", "ascending")])
        self.table = table.take(order).combine_chunks()
        self.texts = [(text or "").encode() for text in self.table["text"].to_pylist()]
        self.bytes = np.frombuffer(b"\n".join(self.texts) + b"\n", np.uint8)
        self.sizes = np.fromiter(map(len, self.texts), np.int64, len(self.texts))
        self.starts = np.cumsum(self.sizes + 1) - self.sizes - 1
        last = np.iinfo(np.int64).max
        self.ids = pc.fill_null(self.table["doc_id"].cast(pa.int64()), int(last)).to_numpy()


def sent(block: int, keys: np.ndarray, n_parts: int) -> pa.Table:
    """Distinct keys of a block, addressed to parts."""
    keys = np.unique(keys)
    cuts = np.searchsorted(keys, np.array([(i << 64) // n_parts for i in range(1, n_parts)], np.uint64))
    pieces = [(i, piece.tobytes()) for i, piece in enumerate(np.split(keys, cuts)) if len(piece)]
    return pa.table({"part": pa.array([i for i, _ in pieces], pa.int64()), "block": pa.array([block] * len(pieces), pa.int64()),
                     "keys": pa.array([keys for _, keys in pieces], pa.binary())})


def common(keys: DataFrame) -> DataFrame:
    """Tell every block which of its keys another block sent too: block, keys."""

    def answer(table: pa.Table) -> pa.Table:
        lists = [np.frombuffer(keys, np.uint64) for keys in table["keys"].to_pylist()]
        everything = np.sort(np.concatenate(lists))
        shared = everything[1:][everything[1:] == everything[:-1]]
        answers = [(block, own[held(own, shared)]) for block, own in zip(table["block"].to_pylist(), lists)]
        answers = [(block, own.tobytes()) for block, own in answers if len(own)]
        return pa.table({"block": pa.array([b for b, _ in answers], pa.int64()), "keys": pa.array([k for _, k in answers], pa.binary())})

    return keys.groupBy("part").applyInArrow(answer, "block long, keys binary")


def held(values: np.ndarray, ascending: np.ndarray) -> np.ndarray:
    """Which values are in a sorted array."""
    if not len(ascending):
        return np.zeros(len(values), bool)
    at = np.searchsorted(ascending, values)
    return ascending[np.minimum(at, len(ascending) - 1)] == values


def received(answers: pa.Table) -> np.ndarray:
    """All keys in a block's answers, sorted."""
    return np.sort(np.frombuffer(b"".join(answers["keys"].to_pylist()), np.uint64)) if answers.num_rows else np.empty(0, np.uint64)


def visited(blocks: DataFrame, answers: DataFrame, visit: Callable[[pa.Table, pa.Table], pa.Table], schema) -> DataFrame:
    """Visit every block of texts together with what it was told; both may be empty for a block."""

    def both(texts: pa.Table, told: pa.Table) -> Iterator[pa.Table]:
        return visit(texts, told)

    return blocks.groupBy("_block").cogroup(answers.groupBy("block")).applyInArrow(both, schema)
