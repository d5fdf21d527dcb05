"""Packing documents into fixed-length token sequences by concatenating and cutting.

All documents form one long run of tokens, cut every ``length`` tokens. A document's place in the
run is its place within its part plus the totals of the parts before, so two passes are enough and
no task sees more than one part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from feedloom.llm.tokens import MOST_WORDS, id_type, token_table

PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def with_bases(tokens: DataFrame) -> DataFrame:
    """Add ``base``: the tokens of all parts before a row's own. One row per part is small enough to broadcast."""
    totals = tokens.groupBy("part").agg(F.max(F.col("start") + F.col("n_tokens")).alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base"))
    return tokens.join(F.broadcast(bases), "part")


def packed_pieces(docs: DataFrame, tokenizer_path: str, length: int = 4096, most_words: int = MOST_WORDS) -> DataFrame:
    """Cut the documents' tokens into sequences of ``length``; one row per piece of a document.

    Columns: doc_id; start, the document's tokens before the piece; length; doc_tokens, with the
    end id; sequence_id and offset, the piece's place; ids, little-endian unsigned 32-bit integers.
    Only the last sequence can be shorter than ``length``. A document that crosses a cut has a
    piece on each side. A null or empty text is one end id. Repeated rows are packed each. Empty
    tables give no rows. Other columns of ``docs`` are ignored. ``most_words`` bounds the memory that Python
    workers keep (see ``WordTokenizer``).
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for base, start, n, doc_id, ids in zip(*(batch.column(i).to_pylist() for i in range(5))):
                ids, begin = np.frombuffer(ids, id_type(ids, n)).astype("<u4"), base + start
                cuts = [begin, *range((begin // length + 1) * length, begin + n, length), begin + n]
                rows += [(doc_id, a - begin, b - a, n, a // length, a % length, ids[a - begin : b - begin].tobytes())
                         for a, b in zip(cuts, cuts[1:])]
            names = [field.split()[0] for field in PIECES.split(", ")]
            types = [pa.int64()] * 6 + [pa.binary()]
            columns = zip(*rows) if rows else [[]] * 7
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    tokens = with_bases(token_table(docs, tokenizer_path, most_words))
    return tokens.select("base", "start", "n_tokens", "doc_id", "ids").mapInArrow(cut, PIECES)


def sequences(pieces: DataFrame, length: int = 4096, pad_id: int = 0) -> DataFrame:
    """Join pieces into training rows: sequence_id, ids (padded), n_tokens (without padding).

    A sequence holds at most ``length`` tokens, which bounds each group. The last one is padded to
    the next power of two.
    """
    part = F.struct("offset", "ids", "length")
    rows = pieces.groupBy("sequence_id").agg(F.sort_array(F.collect_list(part)).alias("p"))
    ids = F.aggregate("p", F.lit(b""), lambda all_ids, piece: F.concat(all_ids, piece["ids"]))
    n = F.aggregate("p", F.lit(0).cast("long"), lambda total, piece: total + piece["length"])
    size = F.least(F.lit(length), F.pow(F.lit(2), F.ceil(F.log2(n)))).cast("int")
    pad = F.lit(int(pad_id).to_bytes(4, "little"))
    missing = F.when(n < size, F.array_repeat(pad, (size - n).cast("int"))).otherwise(F.array())
    padded = F.aggregate(missing, ids, lambda all_ids, one: F.concat(all_ids, one))
    return rows.select("sequence_id", padded.alias("ids"), n.alias("n_tokens"))
