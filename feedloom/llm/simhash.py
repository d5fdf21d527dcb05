"""SimHash near-duplicates: texts whose 64-bit fingerprints differ in few bits.

With at most four differing bits, one of three segments differs in one bit or none. Every fingerprint
is therefore indexed under each segment with each single bit left out; two such fingerprints meet
under an equal key, and their whole distance is then checked. Equal fingerprints are merged first, so
copies, however many, count once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from feedloom.llm.components import connected, merged_labels
from feedloom.llm.storage import prepared, stored

SEED = 42
CROWD = 4096


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The text's SimHash as a signed 64-bit integer.

    Words are lower-cased in A-Z. Every shingle of ``shingle`` words votes for the bits of its XXH64
    with each of its occurrences; a bit is set by more than half of the votes. A shorter text is one
    shingle. A null text or one without words has fingerprint 0.
    """
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    last = max(1, len(words) - shingle + 1)
    spans = zip(starts[:last].tolist(), ends[min(shingle, len(words)) - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    votes = np.fromiter((digest(line[a:b], SEED) for a, b in spans), np.uint64, last).view(np.uint8).reshape(-1, 8)
    counts = sum(np.unpackbits(votes[at : at + 65536], axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
                 for at in range(0, last, 65536))
    return int(np.packbits(2 * counts > last, bitorder="little").view(np.int64)[0])


def fingerprints(text: Column, shingle: int = 4) -> Column:
    """``fingerprint`` of a text column."""

    @F.pandas_udf("long")
    def computed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    return computed(text.cast("string"))


def segment_keys(print_: Column, n_segments: int) -> Column:
    """A key for every bit: the segment that holds the bit, without it."""
    keys, width = [], -(-64 // n_segments)
    for low in range(0, 64, width):
        high = min(64, low + width)
        for bit in range(low, high):
            mask = ((1 << (high - low)) - 1) & ~(1 << (bit - low))
            keys.append(F.shiftrightunsigned(print_, low).bitwiseAND(F.lit(mask)).bitwiseOR(F.lit(bit << width).cast("long")))
    return F.array(*keys)


def linked(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Links between distinct fingerprints at most ``distance`` bits apart: ``node`` and ``to``.

    ``prints`` has each fingerprint once. Links within a bucket are reduced to those that hold its
    groups together. Buckets of over ``CROWD`` fingerprints are split into blocks that meet in pairs.
    """
    n_segments = distance // 2 + 1
    keys = prints.select("fingerprint", F.explode(segment_keys(F.col("fingerprint"), n_segments)).alias("key"))
    crowds = stored(keys.groupBy("key").count().where(F.col("count") > CROWD), "crowds")
    blocks = F.coalesce(F.ceil(F.col("count") / CROWD), F.lit(1)).cast("int")
    met = (keys.join(crowds, "key", "left")
           .withColumn("own", F.pmod(F.xxhash64("fingerprint"), blocks).cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
           .select("key", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "own", "fingerprint"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            columns = np.stack([batch.column(i).to_numpy().astype(np.int64) for i in range(5)])
            columns = columns if rest is None else np.concatenate([rest, columns], axis=1)
            same = (columns[:3] == columns[:3, -1:]).all(axis=0)
            cut = len(same) - int(np.argmin(same[::-1])) if not same.all() else 0
            yield found(columns[:, :cut])
            rest = columns[:, cut:]
        if rest is not None:
            yield found(rest)

    def found(columns: np.ndarray) -> pa.RecordBatch:
        key, a, b, own, prints = columns
        n = len(key)
        new = np.ones(n, bool)
        new[1:] = (columns[:3, 1:] != columns[:3, :-1]).any(axis=0)
        starts = np.flatnonzero(new)
        after = np.repeat(np.append(starts[1:], n), np.diff(np.append(starts, n))) if n else starts
        labels, at, step = np.arange(n), np.arange(n), 1
        while len(at := at[at + step < after[at]]):
            to = at + step
            near = (np.bitwise_count((prints[at] ^ prints[to]).view(np.uint64)) <= distance) & ((a[at] == b[at]) | (own[at] != own[to]))
            labels = merged_labels(labels, at[near], to[near])
            step += 1
        moved = np.flatnonzero(labels != np.arange(n))
        return pa.RecordBatch.from_arrays([pa.array(prints[moved]), pa.array(prints[labels[moved]])], ["node", "to"])

    grouped = met.repartition("key", "a", "b").sortWithinPartitions("key", "a", "b")
    return grouped.mapInArrow(search, "node long, to long")


def components(prints: DataFrame, distance: int) -> DataFrame:
    """For every fingerprint, the first document of its component: fingerprint and ``best``.

    ``best`` has the smallest doc_id and, of its fingerprints in the component, the smallest. Null
    ids come last, so they are named only where a component has no other.
    """
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "distinct")
    component = connected(linked(distinct, distance)).withColumnRenamed("node", "fingerprint")
    parts = distinct.join(component, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    first = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "fingerprint"))
    return parts.join(parts.groupBy("component").agg(first.alias("best")), "component").select("fingerprint", "best")


def fingerprinted(docs: DataFrame, shingle: int, *columns: Column) -> DataFrame:
    """Every document's doc_id, fingerprint and ``columns``, stored."""
    prepared(docs.sparkSession)
    return stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                              fingerprints(F.col("text"), shingle).alias("fingerprint"), *columns), "fingerprints")


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Every document's fingerprint (long) and component_id, the smallest doc_id reachable by links.

    Documents link if their fingerprints differ in at most ``distance`` bits; texts without words
    share fingerprint 0 and link like any others. Rows stay as they are, repeats and null ids
    included; a component without any id has a null component_id. Columns: doc_id, fingerprint,
    component_id.
    """
    prints = fingerprinted(docs, shingle)
    named = components(prints, distance).select("fingerprint", F.col("best.doc_id").alias("component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """One document of every component, the one with the smallest doc_id, with all its columns.

    Of repeated rows, one stays, and so does one row of a component without any doc_id. Rows are
    found again by doc_id and fingerprint, as an id can be null or stand for several texts.
    """
    own = fingerprinted(docs, shingle, F.struct("*").alias("row"))
    first = (components(own.select("doc_id", "fingerprint"), distance).where("fingerprint = best.fingerprint")
             .select(F.col("best.doc_id").alias("first"), F.col("fingerprint").alias("chosen")))
    same = own["doc_id"].eqNullSafe(F.col("first")) & (own["fingerprint"] == F.col("chosen"))
    return own.join(first, same).dropDuplicates(["first", "chosen"]).select("row.*")
