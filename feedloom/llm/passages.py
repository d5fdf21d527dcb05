"""Removing passages that repeat word for word, found by recompression.

Recompression shortens texts in rounds: runs of one word get a name, then neighbouring symbols of which
the first falls in one half of the alphabet and the second in the other. A name is a hash of what it
stands for, so it is the same everywhere, and equal passages get equal names but for a few at their
edges. Names that occur once rule out every window they lie in; what remains is compared as a whole, and
windows that agree are compared again by an independent second name before any word goes.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, types as T

from feedloom.llm import blocks
from feedloom.llm.blocks import Sums, Texts, held, mix, received
from feedloom.llm.storage import prepared

SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
ROUNDS = 5
SECOND = 0xA0761D6478BD642F


@dataclass
class Symbols:
    """Names, and for each the words from ``low`` to ``high`` that decided it; ``open``: a text's end did, too."""

    name: np.ndarray
    text: np.ndarray
    low: np.ndarray
    high: np.ndarray
    open: np.ndarray


def joined(symbols: Symbols, starts: np.ndarray, names: np.ndarray, first: np.ndarray, last: np.ndarray) -> Symbols:
    """Symbols that begin at ``starts``, decided by the old ones from ``first`` to ``last``; -1 or n: none there."""
    n, text = len(symbols.name), symbols.text[starts]
    a, b = np.maximum(first, 0), np.minimum(last, n - 1)
    beyond = (first < 0) | (last >= n) | (symbols.text[a] != text) | (symbols.text[b] != text)
    a, b = np.where(symbols.text[a] == text, a, starts), np.where(symbols.text[b] == text, b, starts)
    return Symbols(names, text, np.minimum(symbols.low[a], symbols.low[starts]), np.maximum(symbols.high[b], symbols.high[starts]),
                   beyond | symbols.open[a] | symbols.open[b] | symbols.open[starts])


def named_runs(s: Symbols) -> Symbols:
    """Name every run of an equal symbol; its neighbours on both sides show where it ends."""
    new = np.ones(len(s.name), bool)
    new[1:] = (s.name[1:] != s.name[:-1]) | (s.text[1:] != s.text[:-1])
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(s.name))
    length = (ends - starts).astype(np.uint64)
    names = np.where(length > 1, mix(s.name[starts] + length * np.uint64(blocks.BASE)), s.name[starts])
    return joined(s, starts, names, starts - 1, ends)


def named_pairs(s: Symbols, round_: int) -> Symbols:
    """Name neighbours whose halves of the alphabet are first, then second; each round halves it anew."""
    second_half = (mix(s.name + np.uint64(round_)) >> np.uint64(63)).astype(bool)
    pair = np.zeros(len(s.name), bool)
    pair[:-1] = ~second_half[:-1] & second_half[1:] & (s.text[1:] == s.text[:-1])
    stays = np.ones(len(s.name), bool)
    stays[1:] = ~pair[:-1]
    at = np.flatnonzero(stays)
    following = s.name[np.minimum(at + 1, len(s.name) - 1)]
    names = np.where(pair[at], mix(s.name[at] * np.uint64(3) + mix(following)), s.name[at])
    return joined(s, at, names, np.where(second_half[at], at - 1, at), np.where(second_half[at], at, at + 1))


class Words:
    """The words of a block of texts, their hashes, and the windows of ``size`` words."""

    def __init__(self, texts: Texts, size: int):
        space = np.ones(len(texts.bytes) + 1, bool)
        space[1:] = SPACES[texts.bytes]
        edges = np.flatnonzero(space[1:] != space[:-1])
        starts, ends = edges[::2], edges[1::2]
        self.text = np.searchsorted(texts.starts, starts, "right") - 1
        self.names = Sums(blocks.LETTERS[texts.bytes]).hashes(starts, ends)
        self.size, n = size, len(starts)
        self.windows = np.arange(max(0, n - size + 1))
        self.windows = self.windows[self.text[self.windows] == self.text[self.windows + size - 1]]
        self.sums = Sums(self.names)

    def window_names(self, at: np.ndarray) -> np.ndarray:
        return self.sums.hashes(at, at + self.size)

    def second_names(self, at: np.ndarray) -> np.ndarray:
        """Names that do not follow from the first: two different windows hardly share both."""
        return Sums(mix(self.names ^ np.uint64(SECOND))).hashes(at, at + self.size)

    def named_alike(self, at: np.ndarray, told: np.ndarray) -> np.ndarray:
        """The windows ``at`` whose first names occur twice here or, as ``told``, in another block."""
        names = self.window_names(at)
        return at[held(names, told) | repeated(names)]

    def symbols(self) -> Symbols:
        at = np.arange(len(self.names))
        found = Symbols(self.names, self.text, at, at + 1, np.zeros(len(at), bool))
        if len(at):
            found = named_runs(found)
            for round_ in range(ROUNDS):
                found = named_pairs(found, round_)
        closed = ~found.open & (found.high - found.low <= self.size)
        return Symbols(*(getattr(found, f)[closed] for f in ("name", "text", "low", "high", "open")))

    def candidates(self, shared: np.ndarray) -> np.ndarray:
        """Windows in which no name occurs only once in all texts; ``shared`` has other blocks' names."""
        s = self.symbols()
        single = ~held(s.name, shared) & ~repeated(s.name)
        change = np.zeros(len(self.names) + 2, np.int64)
        np.add.at(change, np.maximum(s.high[single] - self.size, 0), 1)
        np.add.at(change, s.low[single] + 1, -1)
        return self.windows[np.cumsum(change)[self.windows] == 0]


def repeated(values: np.ndarray) -> np.ndarray:
    """Which values occur twice or more."""
    ascending = np.sort(values)
    return held(values, ascending[1:][ascending[1:] == ascending[:-1]])


def without_repeats(docs: DataFrame, size: int = 35) -> DataFrame:
    """Remove every word that lies in a window of ``size`` words which also starts anywhere else.

    Windows are judged on the input, within one document and across documents; all copies of a
    repeated passage go. ``text`` becomes the words left, joined by single spaces; a text that loses
    nothing stays as it is, layout and null included. Adds ``n_words`` (before) and ``n_removed``,
    which replace columns of those names. Repeated rows are documents of their own and so remove
    each other's windows. Other columns stay.
    """
    prepared(docs.sparkSession)
    docs = docs.drop("n_words", "n_removed")
    dealt, n_blocks = blocks.dealt_to_blocks(docs)
    n_parts = n_blocks // 8 + 1

    def send_names(table: pa.Table) -> pa.Table:
        return blocks.sent(table["_block"][0].as_py(), Words(Texts(table), size).symbols().name, n_parts)

    def send_windows(table: pa.Table, told: pa.Table) -> pa.Table:
        if not table.num_rows:
            return blocks.sent(0, np.empty(0, np.uint64), n_parts)
        words = Words(Texts(table), size)
        return blocks.sent(table["_block"][0].as_py(), words.window_names(words.candidates(received(told))), n_parts)

    def send_checks(table: pa.Table, told: pa.Table) -> pa.Table:
        if not table.num_rows:
            return blocks.sent(0, np.empty(0, np.uint64), n_parts)
        words = Words(Texts(table), size)
        return blocks.sent(table["_block"][0].as_py(), words.second_names(words.named_alike(words.windows, received(told))), n_parts)

    fields = [*docs.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())]

    def remove(table: pa.Table, told: pa.Table) -> pa.Table:
        texts = Texts(table)
        words = Words(texts, size)
        names = words.second_names(words.windows)
        found = words.windows[held(names, received(told)) | repeated(names)]
        change = np.zeros(len(words.names) + 1, np.int64)
        np.add.at(change, found, 1)
        np.add.at(change, found + size, -1)
        gone = np.cumsum(change)[:-1] > 0
        n = np.bincount(words.text, minlength=len(texts.texts))
        lost = np.bincount(words.text[gone], minlength=len(texts.texts))
        kept, ends = texts.table["text"].to_pylist(), np.cumsum(n)
        for i in np.flatnonzero(lost):
            left = ~gone[ends[i] - n[i] : ends[i]]
            kept[i] = b" ".join(compress(texts.texts[i].split(), left)).decode()
        out = texts.table.drop_columns("_block")
        out = out.set_column(out.schema.get_field_index("text"), "text", pa.array(kept, out.schema.field("text").type))
        return out.append_column("n_words", pa.array(n, pa.int64())).append_column("n_removed", pa.array(lost, pa.int64()))

    names = dealt.groupBy("_block").applyInArrow(send_names, blocks.KEYS)
    windows = blocks.visited(dealt, blocks.common(names), send_windows, blocks.KEYS)
    checks = blocks.visited(dealt, blocks.common(windows), send_checks, blocks.KEYS)
    return blocks.visited(dealt, blocks.common(checks), remove, T.StructType(fields))
