"""Connected components of a graph of links, found by rounds of joins."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from feedloom.llm.storage import stored


def merged_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Join the groups of ``labels`` that the links (left, right) connect.

    ``labels`` names for every position the smallest position of its group; so does the result.
    """
    while True:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return labels
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels[labels] != labels).any():
            labels = labels[labels]


def connected(links: DataFrame) -> DataFrame:
    """The component of every linked node: ``node`` and ``component``, its smallest reachable node.

    ``links`` has two columns of longs. Each round hangs every node's larger neighbours, then its
    smaller ones, on the smallest node it knows; paths shrink by half or more each time. A
    round is written to the shared folder before the next one. Links of a node to itself and nulls
    are ignored; repeated links count once.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).where(f"{a} <> {b}").distinct()
    links, before = stored(links, "links"), None
    while True:
        both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.min("to").alias("least")).where("least < node")
        # Larger neighbours hang on the smallest node known.
        hung = (links.select(F.col("to").alias("node"), F.col("node").alias("larger")).join(least, "node", "left")
                .select(F.col("larger").alias("node"), F.coalesce("least", "node").alias("to")).distinct())
        # Smaller neighbours, and the node itself, hang on the smallest of them.
        smallest = hung.groupBy("node").agg(F.min("to").alias("least"))
        moved = hung.join(smallest, "node").where("to <> least").select(F.col("to").alias("node"), F.col("least").alias("to"))
        links = stored(moved.unionByName(smallest.withColumnRenamed("least", "to")).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if now == before:
            return links.withColumnRenamed("to", "component")
        before = now
