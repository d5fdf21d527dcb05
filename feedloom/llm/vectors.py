"""Near-duplicate vectors by an epsilon grid order join.

Unit vectors with a high cosine are close in every direction. They are sorted by the cells of a grid
over the leading principal directions, cut into sequence intervals, and intervals are joined
recursively: two whose bounding boxes are farther apart than the cosine allows are skipped, others
are halved until small enough to compare outright. Equal vectors are merged first and count by number.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, functions as F, types as T

from feedloom.llm.components import connected, merged_labels
from feedloom.llm.storage import prepared, stored

INTERVAL = 2048
LEAF = 512
DIRECTIONS = 6
INTERVALS = ("interval long, label string, n_dims int, low array<double>, high array<double>, first_cell long, last_cell long, "
             "nodes binary, copies binary, places binary, vectors binary")


def usable(vector: Column) -> Column:
    """Whether a cosine is defined: no null, no component that is null or not finite, and not all zero."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(vector.isNotNull() & sound & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(vectors: pa.Array) -> np.ndarray:
    """Equally long lists as rows of doubles."""
    return np.asarray(vectors.flatten(), float).reshape(len(vectors), -1)


def unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def by_length(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Rows whose vectors have one length each."""
    sizes = batch.column("n_dims").to_numpy()
    for size in np.unique(sizes):
        yield batch.filter(pa.array(sizes == size))


def principal(groups: DataFrame) -> dict[int, np.ndarray]:
    """For each length of vector, its leading principal directions over all vectors.

    Tasks add up products of components; one small matrix per task and length is summed in one place.
    """

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for same in by_length(batch):
                rows = unit(matrix(same.column("vector")))
                sums[rows.shape[1]] = sums.get(rows.shape[1], 0) + rows.T @ rows
        yield packed(sums)

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for size, part in zip(batch.column("n_dims").to_pylist(), batch.column("sums").to_pylist()):
                sums[size] = sums.get(size, 0) + np.frombuffer(part).reshape(size, size)
        yield packed(sums)

    def packed(sums: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())],
                                          ["n_dims", "sums"])

    schema = "n_dims int, sums binary"
    rows = groups.select("vector", "n_dims").mapInArrow(products, schema).repartition(1).mapInArrow(total, schema).collect()
    found = {}
    for size, sums in rows:
        _, directions = np.linalg.eigh(np.frombuffer(sums).reshape(size, size))
        found[size] = directions[:, ::-1][:, :DIRECTIONS]
    return found


def intervals(groups: DataFrame, reach: float) -> DataFrame:
    """Sequence intervals of at most ``INTERVAL`` vectors in grid order, each with its bounding box."""
    directions = principal(groups)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for same in by_length(batch):
                rows = unit(matrix(same.column("vector")))
                cells = np.floor(rows @ directions[rows.shape[1]] / reach).astype(np.int64)
                yield pa.RecordBatch.from_arrays([*same.columns, pa.array(list(cells), pa.list_(pa.int64()))], [*same.schema.names, "cells"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, part = 0, TaskContext.get().partitionId()
        for batch in batches:
            keys = np.array([hash(k) for k in zip(batch.column("label").to_pylist(), batch.column("n_dims").to_pylist())])
            ends = np.flatnonzero(np.diff(keys)) + 1
            for a, b in zip([0, *ends], [*ends, len(keys)]):
                for at in range(a, b, INTERVAL):
                    some = batch.slice(at, min(INTERVAL, b - at))
                    rows = unit(matrix(some.column("vector")))
                    places = rows @ directions[rows.shape[1]]
                    low, high = places.min(axis=0), places.max(axis=0)
                    yield pa.RecordBatch.from_pylist([{
                        "interval": (part << 32) + number, "label": some.column("label")[0].as_py(), "n_dims": rows.shape[1],
                        "low": low, "high": high, "first_cell": math.floor(low[0] / reach), "last_cell": math.floor(high[0] / reach),
                        "nodes": some.column("node").to_numpy().tobytes(), "copies": some.column("copies").to_numpy().tobytes(),
                        "places": places.tobytes(), "vectors": rows.tobytes()}], schema)
                    number += 1

    schema = pa.schema([("interval", pa.int64()), ("label", pa.string()), ("n_dims", pa.int32()), ("low", pa.list_(pa.float64())),
                        ("high", pa.list_(pa.float64())), ("first_cell", pa.int64()), ("last_cell", pa.int64()),
                        *((name, pa.binary()) for name in ("nodes", "copies", "places", "vectors"))])
    order = ["label", "n_dims", "cells", "node"]
    in_order = groups.mapInArrow(placed, T.StructType([*groups.schema.fields, T.StructField("cells", T.ArrayType(T.LongType()))])).repartitionByRange(*order)
    return stored(in_order.sortWithinPartitions(*order).mapInArrow(cut, INTERVALS), "intervals")


def close_pairs(a: tuple, b: tuple, least: float, reach: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of vectors in two intervals with a cosine of at least ``least``.

    An interval is (first position, places, vectors, number). Joined with itself, it gives each pair once.
    """
    gap = np.maximum(a[1].min(axis=0) - b[1].max(axis=0), b[1].min(axis=0) - a[1].max(axis=0)).clip(0)
    if gap @ gap > reach * reach:
        return
    if max(len(a[1]), len(b[1])) <= LEAF:
        left, right = np.nonzero(a[2] @ b[2].T >= least)
        if a[0] == b[0] and a[3] == b[3]:
            left, right = left[left < right], right[left < right]
        yield left + a[0], right + b[0]
        return
    halves = [[x] if len(x[1]) <= LEAF else [(x[0], x[1][: len(x[1]) // 2], x[2][: len(x[1]) // 2], x[3]),
                                             (x[0] + len(x[1]) // 2, x[1][len(x[1]) // 2 :], x[2][len(x[1]) // 2 :], x[3])]
              for x in (a, b)]
    for x in halves[0]:
        for y in halves[1]:
            if a[3] != b[3] or x[0] <= y[0]:
                yield from close_pairs(x, y, least, reach)


def links(cut: DataFrame, least: float, reach: float) -> DataFrame:
    """Per pair of intervals, each linked vector: node, n_links (copies on the other side) and one link's end, ``to``."""
    boxes = cut.select("interval", "label", "n_dims", "low", "high", "first_cell", "last_cell")
    left = boxes.select("label", "n_dims", F.struct("interval", "low", "high").alias("a"),
                        F.explode(F.sequence(F.col("first_cell") - 1, F.col("last_cell") + 1)).alias("cell"))
    right = boxes.select("label", "n_dims", F.struct("interval", "low", "high").alias("b"),
                         F.explode(F.sequence("first_cell", "last_cell")).alias("cell"))
    gap = F.zip_with(F.zip_with("a.low", "b.high", lambda x, y: x - y), F.zip_with("b.low", "a.high", lambda x, y: x - y),
                     lambda x, y: F.greatest(x, y, F.lit(0.0)))
    apart = F.aggregate(gap, F.lit(0.0), lambda total, x: total + x * x)
    pairs = (left.join(right, ["label", "n_dims", "cell"]).where("a.interval <= b.interval").where(apart <= reach * reach)
             .select(F.col("a.interval").alias("a"), F.col("b.interval").alias("b")).distinct())
    side = lambda name: cut.select(F.col("interval").alias(name), F.struct("n_dims", "nodes", "copies", "places", "vectors").alias(f"{name}s"))
    met = pairs.join(side("a"), "a").join(side("b"), "b")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                same = row["a"] == row["b"]
                sides = [row["as"]] if same else [row["as"], row["bs"]]
                nodes, copies = (np.concatenate([np.frombuffer(s[k], np.int64) for s in sides]) for k in ("nodes", "copies"))
                n = len(row["as"]["nodes"]) // 8
                a, b = ((0, np.frombuffer(s["places"]).reshape(len(s["nodes"]) // 8, -1),
                         np.frombuffer(s["vectors"]).reshape(-1, s["n_dims"]), s_id) for s, s_id in ((row["as"], row["a"]), (row["bs"], row["b"])))
                labels, counts = np.arange(len(nodes)), np.zeros(len(nodes), np.int64)
                for left, right in close_pairs(a, b, least, reach):
                    right = right if same else right + n
                    np.add.at(counts, left, copies[right])
                    np.add.at(counts, right, copies[left])
                    labels = merged_labels(labels, left, right)
                linked = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(counts[linked]), pa.array(nodes[labels[linked]])],
                                                 ["node", "n_links", "to"])

    return met.repartition("a", "b").mapInArrow(compare, "node long, n_links long, to long")


def linked_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Links of every vector with others of its label: vec_id, n_links, component_id, kept.

    ``vectors`` has vec_id, embedding and label. Two vectors link if their labels are equal and not
    null and their cosine, in double precision, is at least ``least``. Vectors that are null, all
    zero or hold a null or non-finite component link with nothing, and so do vectors of different
    lengths. component_id is the smallest vec_id reachable; ``kept`` marks the vector that has it. A
    repeated row is one more vector. Rows without a vec_id link like any others; a component of such
    rows alone has a null component_id, and one of its rows is kept.
    """
    prepared(vectors.sparkSession)
    reach = math.sqrt(2 - 2 * least) + 1e-6
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"),
                          F.col("label").cast("string").alias("label"))
    sound = usable(F.col("vector")) & F.col("label").isNotNull()
    rows = rows.withColumn("vector", F.when(sound, F.col("vector")))
    groups = (rows.where("vector IS NOT NULL").groupBy("label", "vector")
              .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"), F.count_if(F.isnull("vec_id")).alias("unnamed"))
              .withColumn("node", F.monotonically_increasing_id()).withColumn("n_dims", F.size("vector")))
    groups = stored(groups, "vectors")
    found = stored(links(intervals(groups.select("vector", "n_dims", "label", "node", "copies"), reach), least, reach), "vector-links")
    counts = found.groupBy("node").agg(F.sum("n_links").alias("others"))
    parts = (groups.select("node", "first").join(connected(found.select("node", "to")), "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    named = parts.join(parts.groupBy("component").agg(F.min("first").alias("component_id")), "component").drop("first")
    known = (groups.join(counts, "node", "left").join(named, "node")
             .withColumn("n_links", F.coalesce("others", F.lit(0)) + F.col("copies") - 1))
    component = F.coalesce("component_id", "vec_id")
    with_id = (rows.where("vec_id IS NOT NULL OR vector IS NULL")
               .join(known.select("label", "vector", "n_links", "component_id"), ["label", "vector"], "left")
               .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                       F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept")))
    # Equal vectors without an id are told apart by number only.
    first = F.isnull("component_id") & (F.col("node") == F.col("component")) & (F.col("copy") == 1)
    without_id = (known.where("unnamed > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), "unnamed")))
                  .select(F.lit(None).cast("long").alias("vec_id"), "n_links", "component_id", first.alias("kept")))
    return with_id.unionByName(without_id)
