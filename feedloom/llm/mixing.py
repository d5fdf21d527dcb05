"""Mixing sources to target weights, dealt exactly to output shards.

A source's documents are grouped into blocks. How many blocks of each source a shard gets is drawn
from a tree: the whole quota is split in two by a multivariate hypergeometric draw, each half again,
down to the shards. The parts are as random as a full shuffle would make them, sum up exactly, and
each shard can find its own without knowing the others. Its blocks are the next ones of a random
order of all blocks, so shards are disjoint.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from feedloom.llm.storage import prepared, stored
from feedloom.llm.words import n_words

MOST_REPEATS = 3
SLACK = 0.001
SEED = 11


def targets(sizes: dict[str | None, int], weights: dict[str | None, float], most: float = MOST_REPEATS) -> dict:
    """Words to take of each source: all sizes shared by weight, none above ``most`` times its own size.

    What exceeds a source's bound is shared among the others by weight, until none is above.
    """
    left, open_sources, found = float(sum(sizes.values())), set(sizes), {}
    while open_sources:
        unit = left / sum(weights[source] for source in open_sources)
        full = {source for source in open_sources if weights[source] * unit > most * sizes[source]}
        if not full:
            return found | {source: weights[source] * unit for source in open_sources}
        found |= {source: float(most * sizes[source]) for source in full}
        left -= sum(found[source] for source in full)
        open_sources -= full
    return found


def shard_quotas(blocks: np.ndarray, shard: int, n_shards: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The shard's first block and its number of blocks, for every source.

    Walks from the tree's root, where all ``blocks`` are, to the shard's leaf. A node's draw depends
    only on the seed and the node, so all shards see the same tree.
    """
    low, high, first, count = 0, n_shards, np.zeros_like(blocks), blocks.copy()
    while high - low > 1:
        middle = (low + high) // 2
        draw = np.random.default_rng((seed, low, high))
        total = int(count.sum())
        here = total * (middle - low) // (high - low)
        part = draw.multivariate_hypergeometric(count, here, method="marginals") if total else count
        if shard < middle:
            high, count = middle, part
        else:
            low, first, count = middle, first + part, count - part
    return first, count


def planned(docs: DataFrame, seed: int = SEED, block_docs: int = 64) -> DataFrame:
    """Size and target of every document: doc_id, source, size, source_size, target, and its block.

    Sizes are words; null and empty texts have none. Sources in code point order, null last, weigh
    1, 2, 3, 1, 2, ... The number of sources bounds what reaches the driver.
    """
    spark = prepared(docs.sparkSession)
    sized = stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                               n_words(F.col("text")).alias("size")), "sizes")
    per_source = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n_docs")).collect()
    per_source.sort(key=lambda row: (row.source is None, (row.source or "").encode()))
    size = {row.source: row["size"] for row in per_source}
    target = targets(size, {row.source: 1 + i % 3 for i, row in enumerate(per_source)})
    plans = [(row.source, i, row["size"], target[row.source], -(-row.n_docs // block_docs),
              min(MOST_REPEATS, int(target[row.source] // row["size"])) if row["size"] else 0)
             for i, row in enumerate(per_source)]
    plan = spark.createDataFrame(plans, "of string, source_no int, source_size long, target double, n_blocks long, passes int")
    return (sized.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("of")))
            .withColumn("block", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col("n_blocks"))).drop("of", "n_blocks"))


def filled(plan: DataFrame, seed: int) -> DataFrame:
    """The documents that fill what whole passes leave of each source's target.

    Blocks are taken in random order, and of the one in which the target falls the documents that
    still fit. A long document can leave much room there. Later blocks fill it in the same way, with
    documents that fit, until less than ``SLACK`` of the target is missing or nothing fits.
    """
    spark, columns = plan.sparkSession, ["doc_id", "source", "size", "source_no", "block", "passes"]
    placed = plan.where("size > 0").withColumn("place", F.xxhash64("source_no", "block", F.lit(seed)))
    order = Window.partitionBy("source_no").orderBy("place", "block")

    def fitting(rows: pd.DataFrame) -> pd.DataFrame:
        """Documents of a source's last block, in random order, as long as they fit."""
        room, taken = rows["room"].iloc[0], []
        for rank, words in rows.groupby("rank")["size"].sum().items():
            if words <= room:
                taken.append(rank)
                room -= words
        return rows[rows["rank"].isin(taken)]

    sources = plan.select("source_no", "target", F.expr("target - passes * source_size").alias("rest")).distinct().collect()
    slack = {row.source_no: SLACK * row.target for row in sources}
    rooms, whole, parts = [(row.source_no, row.rest, None) for row in sources if row.rest > 0], [], []
    while rooms:
        now = spark.createDataFrame(rooms, "source_no int, most double, after long")
        left = placed.join(F.broadcast(now), "source_no").where("size <= most AND (after IS NULL OR place > after)")
        blocks = (left.groupBy("source_no", "block", "place").agg(F.sum("size").alias("block_size"), F.first("most").alias("most"))
                  .withColumn("room", F.col("most") - F.sum("block_size").over(order) + F.col("block_size")).where("room > 0")
                  .select("source_no", "block", "place", "most", "room", (F.col("room") >= F.col("block_size")).alias("whole")))
        blocks = stored(blocks, "blocks")
        whole.append(blocks.where("whole").select("source_no", "block", "most"))
        last = blocks.where("NOT whole").select("source_no", "block", "most", "room")
        cut = (plan.where("size > 0").join(F.broadcast(last), ["source_no", "block"]).where("size <= most")
               .select(*columns, "room", F.xxhash64("doc_id", "block", F.lit(seed)).alias("rank")))
        parts.append(stored(cut.groupBy("source_no").applyInPandas(fitting, cut.schema).select(*columns), "last-blocks"))
        taken = dict(parts[-1].groupBy("source_no").agg(F.sum("size")).collect())
        ends = [(row.source_no, row.room - taken.get(row.source_no, 0), row.place) for row in blocks.where("NOT whole").collect()]
        rooms = [end for end in ends if end[1] >= max(1, slack[end[0]])]
    found = plan.limit(0).select(*columns)
    if whole:
        found = plan.where("size > 0").join(reduce(DataFrame.unionByName, whole), ["source_no", "block"]).where("size <= most").select(*columns)
    return reduce(DataFrame.unionByName, parts, found)


def mixed(plan: DataFrame, n_shards: int = 64, seed: int = SEED) -> DataFrame:
    """The mix of ``planned`` documents: one row per use of one, with its copy, shard and position.

    A source's documents are used as often as its target holds its size, and some of them once more
    to fill the rest. So a source misses its target by less than a thousandth, or by less than any
    document it could still use, and no document is used more than three times. Documents without
    words are used in whole passes only. Repeated rows are used alike. Reruns give the same mix.
    """
    columns = ["doc_id", "source", "size", "source_no", "block", "passes"]
    extra = filled(plan, seed).withColumn("copy", F.col("passes"))
    whole = plan.select(*columns, F.explode(F.sequence(F.lit(0), F.col("passes") - 1)).alias("copy")).where("passes > 0")
    uses = whole.where("copy >= 0").unionByName(extra)
    return dealt(uses, n_shards, seed).drop("source_no", "block", "passes")


def dealt(uses: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Give every use of a block a shard, and every document a random place in it."""
    spark = uses.sparkSession
    drawn = stored(uses.select("source_no", "block", "copy").distinct(), "uses")
    order = Window.partitionBy("source_no").orderBy(F.xxhash64("source_no", "block", "copy", F.lit(seed + 1)), "block", "copy")
    numbered = drawn.withColumn("number", F.row_number().over(order) - 1)
    n_uses = dict(drawn.groupBy("source_no").count().collect())
    counts = np.array([n_uses.get(i, 0) for i in range(max(n_uses, default=-1) + 1)], np.int64)

    def quotas(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for shard in part["id"]:
                first, count = shard_quotas(counts, shard, n_shards, seed)
                yield pd.DataFrame({"source_no": np.arange(len(counts), dtype="int32"), "shard": shard, "first": first,
                                    "count": count})

    quota = spark.range(n_shards).mapInPandas(quotas, "source_no int, shard long, first long, count long").where("count > 0")
    each = quota.select("source_no", "shard", F.explode(F.sequence("first", F.col("first") + F.col("count") - 1)).alias("number"))
    shards = numbered.join(each, ["source_no", "number"]).drop("number")
    return (uses.join(shards, ["source_no", "block", "copy"])
            .withColumn("position", F.xxhash64("doc_id", "copy", "shard", F.lit(seed + 2))))


def usage(plan: DataFrame, mix: DataFrame) -> DataFrame:
    """How many words the mix takes of every document, repeats included: doc_id, size, source_size, target, taken."""
    times = mix.groupBy(F.col("doc_id").alias("used")).agg(F.count_distinct("copy").alias("times"))
    taken = (F.col("size") * F.coalesce("times", F.lit(0))).alias("taken")
    return (plan.join(times, F.col("doc_id").eqNullSafe(F.col("used")), "left")
            .select("doc_id", "size", "source_size", "target", taken))


def mixed_documents(docs: DataFrame, n_shards: int = 64) -> DataFrame:
    """The mix itself: the documents' own rows, repeated as drawn, by shard and in random order within each."""
    mix = mixed(planned(docs), n_shards).groupBy(F.col("doc_id").alias("_used"), "copy").agg(
        F.min("shard").alias("_shard"), F.min("position").alias("_position"))
    rows = docs.join(mix, docs["doc_id"].eqNullSafe(F.col("_used")))
    return (rows.repartition(n_shards, "_shard").sortWithinPartitions("_shard", "_position").select(*[docs[c] for c in docs.columns]))
