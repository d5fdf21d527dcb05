"""Token ids of whole texts, from a vocabulary file of the ``tokenizers`` library."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from feedloom.llm.storage import prepared, stored

END_ID = 2

# Words that a Python worker remembers, at about 130 bytes each.
MOST_WORDS = 1_000_000


class WordTokenizer(dict):
    """Encodes texts word by word and remembers the ids of words it has seen.

    The vocabulary must drop white space and never join characters across it, as tokenizers that
    mark word ends do; a text's ids are then its words' ids in order. ``most_words`` bounds the
    memory of remembered words: when it is passed, the memory starts anew.
    """

    def __init__(self, path: str, most_words: int = MOST_WORDS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.type = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.end = np.array([END_ID], self.type).tobytes()
        self.most_words = most_words
        self.added = [token.content.encode().lower() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.parts_marks = all(self.ids(f"Ab{mark}") == self.ids("ab") + self.ids(mark) for mark in ".,")

    def ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def __missing__(self, word: bytes) -> bytes:
        # A vocabulary that ignores case and parts letters from full stops and commas needs fewer words.
        # Its added tokens are matched by exact case, so words like them are encoded as they stand.
        small = word.lower()
        eased = self.parts_marks and not any(token in small for token in self.added)
        small = small if eased else word
        if eased and small[-1:] in b".," and small[-2:-1].isalpha():
            packed = self[small[:-1]] + self[small[-1:]]
        elif small != word:
            packed = self[small]
        else:
            packed = np.array(self.ids(word.decode()), self.type).tobytes()
        self[word] = packed
        return packed

    def encode(self, text: str | None) -> bytes:
        """The text's ids and the end id, as little-endian unsigned integers of ``type``."""
        if len(self) > self.most_words:
            self.clear()
        return b"".join(map(self.__getitem__, (text or "").encode().split())) + self.end


@lru_cache(1)
def word_tokenizer(path: str, most_words: int = MOST_WORDS) -> WordTokenizer:
    """The process's tokenizer, whose memory serves all tasks that a Python worker runs."""
    return WordTokenizer(path, most_words)


def token_table(docs: DataFrame, tokenizer_path: str, most_words: int = MOST_WORDS) -> DataFrame:
    """Encode every document once and store the ids: part, start (within the part), doc_id, ids.

    A part is what one task read. Starts count tokens from the part's first one, so a part's
    total is known without reading its ids again. A null text has the end id alone.
    """
    prepared(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part, start = word_tokenizer(tokenizer_path, most_words), TaskContext.get().partitionId(), 0
        for batch in batches:
            ids = [tokenizer.encode(text.as_py()) for text in batch.column("text")]
            sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // tokenizer.type.itemsize
            ends = start + np.cumsum(sizes)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ids), part)), pa.array(ends - sizes), pa.array(sizes),
                 batch.column("doc_id"), pa.array(ids, pa.binary())],
                ["part", "start", "n_tokens", "doc_id", "ids"])
            start = int(ends[-1]) if len(ids) else start

    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return stored(narrow.mapInArrow(encode, "part long, start long, n_tokens long, doc_id long, ids binary"), "tokens")


def id_type(ids: bytes, n_tokens: int) -> np.dtype:
    """The integer type in which ``token_table`` stored these ids."""
    return np.dtype(f"<u{len(ids) // n_tokens}")
