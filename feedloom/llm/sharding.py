"""Documents in shards of near equal size, and moving as few bytes as possible when sizes change.

A shard is a list of block files. Which shard gives how much to which follows from a minimum-cost
flow between the shards' old sizes and their new capacities. Whole blocks then change hands in the
list alone; only blocks through which a cut runs are written anew.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F, types as T

from feedloom.llm.storage import prepared, stored

BLOCK_BYTES = 32 << 20
ROW_BYTES = 16
BLOCKS = "version int, block long, shard int, n_bytes long, n_rows long"


@dataclass(frozen=True)
class Shards:
    """Folders of block files, one per version, and a row per block in use (``BLOCKS``)."""

    folders: tuple[str, ...]
    columns: T.StructType
    blocks: DataFrame


def block_rows(spark: SparkSession, folder: str, columns: T.StructType) -> DataFrame:
    """The documents of one folder, with their ``_block``."""
    return spark.read.schema(T.StructType([*columns, T.StructField("_block", T.LongType())])).parquet(folder)


def document_bytes(text: str = "text") -> Column:
    """What a document takes: its text in UTF-8 and ``ROW_BYTES``; a null text has no bytes."""
    return F.coalesce(F.octet_length(F.col(text).cast("string")), F.lit(0)).cast("long") + ROW_BYTES


def cheapest_transfers(sizes: Sequence[int], capacities: Sequence[int], cost: np.ndarray | None = None) -> np.ndarray:
    """Bytes to send from each old shard (row) to each new one (column) at the least total cost.

    A byte costs nothing where it is and 1 elsewhere, or as ``cost`` says (no negative costs). The flow grows
    along cheapest paths, which may send earlier transfers another way. Work grows with the cube of the
    number of shards and not with their size.
    """
    left, room = np.array(sizes, np.int64), np.array(capacities, np.int64)
    if left.sum() > room.sum():
        raise ValueError(f"{left.sum()} bytes do not fit into {room.sum()}.")
    if cost is None:
        cost = (np.arange(len(left))[:, None] != np.arange(len(room))).astype(np.int64)
    flow, far = np.zeros(cost.shape, np.int64), np.iinfo(np.int64).max // 4
    while left.any():
        old, new = np.where(left > 0, 0, far), np.full(len(room), far)
        from_old, from_new = np.zeros(len(room), int), np.full(len(left), -1)
        while True:
            there = old[:, None] + cost
            closer = there.min(0) < new
            new[closer], from_old[closer] = there.min(0)[closer], there.argmin(0)[closer]
            back = np.where(flow > 0, new - cost, far)
            closer = back.min(1) < old
            if not closer.any():
                break
            old[closer], from_new[closer] = back.min(1)[closer], back.argmin(1)[closer]
        to = int(np.where(room > 0, new, far).argmin())
        path, at = [], to
        while True:
            path.append((from_old[at], at, 1))
            source, at = from_old[at], from_new[from_old[at]]
            if at < 0:
                break
            path.append((source, at, -1))
        amount = min(left[source], room[to], *(flow[i, j] for i, j, sign in path if sign < 0))
        for i, j, sign in path:
            flow[i, j] += sign * amount
        left[source] -= amount
        room[to] -= amount
    return flow


def block_table(rows: DataFrame, version: int, shard: Column) -> DataFrame:
    totals = rows.groupBy("_block").agg(F.sum(document_bytes()).alias("n_bytes"), F.count("*").alias("n_rows"))
    return totals.select(F.lit(version).alias("version"), F.col("_block").alias("block"), shard.cast("int").alias("shard"),
                         "n_bytes", "n_rows")


def numbers(values: Sequence[int]) -> Column:
    return F.array(*[F.lit(int(value)).cast("long") for value in values])


def shards_by_text(docs: DataFrame, folder: str, n_shards: int) -> Shards:
    """Write documents to ``folder`` in ``n_shards`` shards, equal texts together.

    Copies of a text share a block, unless they fill more than one; then they are spread over blocks of
    their shard by ``doc_id``. Sizes follow from the texts, so shards can be very uneven. All
    columns are kept; one named ``_block`` is dropped.
    """
    prepared(docs.sparkSession)
    docs = docs.drop("_block")
    columns, key = docs.schema, F.xxhash64(F.col("text").cast("string"))
    keyed = docs.withColumn("_shard", F.pmod(key, F.lit(n_shards)).cast("int"))
    sums = dict(keyed.groupBy("_shard").agg(F.sum(document_bytes())).collect())
    counts = [sums.get(shard, 0) // BLOCK_BYTES + 1 for shard in range(n_shards)]
    # Stored, the few texts whose copies fill a block have a known size, and Spark sends them to the documents if it is small.
    large = docs.groupBy(key.alias("_large")).agg(F.sum(document_bytes()).alias("_sum")).where(F.col("_sum") > BLOCK_BYTES // 2)
    large = stored(large, "large-groups")
    spread = F.coalesce(F.pmod(F.xxhash64("doc_id"), 4 * F.floor(F.col("_sum") / BLOCK_BYTES) + 4), F.lit(0))
    within = F.pmod(F.xxhash64(key, spread), numbers(counts)[F.col("_shard")])
    block = numbers(np.cumsum(counts) - counts)[F.col("_shard")] + within
    placed = keyed.join(large, key == F.col("_large"), "left").withColumn("_block", block)
    placed.select(*columns.names, "_block").repartition(sum(counts) // 3 + 1, "_block").write.partitionBy("_block").parquet(folder)
    owner = F.array_position(F.transform(numbers(np.cumsum(counts)), lambda end: end > F.col("_block")), True) - 1
    return Shards((folder,), columns, stored(block_table(block_rows(docs.sparkSession, folder, columns), 0, owner), "blocks"))


def cut_block(table: pa.Table, wanted: list[tuple[int, int]]) -> pa.Table:
    """Deal a block's documents to new blocks, each of which wants some bytes: (new block, bytes).

    Large texts go first, each to the block that lacks most; copies stay together where they fit.
    """
    texts = table["text"].cast(pa.large_string()).to_pylist()
    copies: dict[str | None, list[int]] = {}
    for row, text in enumerate(texts):
        copies.setdefault(text, []).append(row)
    size = {text: len((text or "").encode()) + ROW_BYTES for text in copies}
    lacks, given = dict(wanted), np.empty(len(texts), np.int64)
    for text, rows in sorted(copies.items(), key=lambda pair: (-size[pair[0]] * len(pair[1]), pair[0] or "")):
        most = max(lacks, key=lacks.get)
        for group in [rows] if size[text] * len(rows) <= lacks[most] else [[row] for row in rows]:
            most = max(lacks, key=lacks.get)
            lacks[most] -= size[text] * len(group)
            given[group] = most
    return table.set_column(table.schema.get_field_index("_block"), "_block", pa.array(given))


def resharded(shards: Shards, folder: str, capacities: Sequence[int]) -> Shards:
    """Move as few bytes as possible so that no shard holds more than its capacity.

    Blocks that change hands whole stay where they are; cut ones are written to ``folder``. A shard misses
    its size by a few of the smallest documents in the blocks cut for it, or by one that fits nowhere.
    Files of earlier versions stay, so older ``Shards`` remain readable.
    """
    spark = prepared(shards.blocks.sparkSession)
    sums = dict(shards.blocks.groupBy("shard").agg(F.sum("n_bytes")).collect())
    sizes = [sums.get(shard, 0) for shard in range(max(sums, default=-1) + 1)]
    cuts = []
    for shard, row in enumerate(cheapest_transfers(sizes, capacities)):
        to = sorted(np.flatnonzero(row).tolist(), key=lambda other: (other != shard, other))
        ends = np.cumsum(row[to]).tolist()
        cuts += [(shard, end - int(row[other]), end, other) for other, end in zip(to, ends)]
    cuts = spark.createDataFrame(cuts, "shard int, low long, high long, other int")
    end = F.sum("n_bytes").over(Window.partitionBy("shard").orderBy("version", "block"))
    shares = (shards.blocks.withColumn("end", end).join(cuts, "shard").withColumn("begin", F.col("end") - F.col("n_bytes"))
              .where("begin < high AND end > low")
              .groupBy("version", "block", "n_bytes", "n_rows")
              .agg(F.array_sort(F.collect_list(F.struct("other", (F.least("end", "high") - F.greatest("begin", "low")).alias("share"))))
                   .alias("shares")))
    shares = stored(shares, "shares")
    whole = shares.where("size(shares) = 1").select("version", "block", F.col("shares")[0]["other"].alias("shard"), "n_bytes", "n_rows")

    # There are fewer cut blocks than transfers between shards.
    owners, wanted = [], {}
    for version, block, parts in shares.where("size(shares) > 1").select("version", "block", "shares").collect():
        wanted[version, block] = [(len(owners) + i, share) for i, (_, share) in enumerate(parts)]
        owners += [other for other, _ in parts]
    if not owners:
        return Shards(shards.folders, shards.columns, stored(whole, "blocks"))
    for version in sorted({version for version, _ in wanted}):
        rows = block_rows(spark, shards.folders[version], shards.columns)
        own = {block: parts for (v, block), parts in wanted.items() if v == version}

        def cut(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
            return cut_block(table, own[key[0].as_py()])

        new = rows.where(F.col("_block").isin(*own)).groupBy("_block").applyInArrow(cut, rows.schema)
        new.repartition("_block").write.mode("append").partitionBy("_block").parquet(folder)
    new = block_rows(spark, folder, shards.columns)
    fresh = block_table(new, len(shards.folders), numbers(owners)[F.col("_block").cast("int")])
    return Shards((*shards.folders, folder), shards.columns, stored(whole.unionByName(fresh), "blocks"))


def equal_capacities(total: int, n_shards: int) -> list[int]:
    return [total // n_shards + (shard < total % n_shards) for shard in range(n_shards)]


def evenly_sharded(docs: DataFrame, folder: str, n_shards: int) -> Shards:
    """Write documents to ``n_shards`` shards of near equal bytes, most copies of a text together."""
    uneven = shards_by_text(docs, f"{folder}/by-text", n_shards)
    total = uneven.blocks.agg(F.sum("n_bytes")).first()[0] or 0
    return resharded(uneven, f"{folder}/even", equal_capacities(total, n_shards))


def placed_documents(shards: Shards, *columns: Column | str) -> DataFrame:
    """``columns`` of all documents as the block files hold them, with shard and slot (from 0, without gaps)."""
    before = F.sum("n_rows").over(Window.partitionBy("shard").orderBy("version", "block")) - F.col("n_rows")
    blocks = shards.blocks.select("version", "block", "shard", before.alias("_before"))
    parts = []
    for version, folder in enumerate(shards.folders):
        rows = block_rows(shards.blocks.sparkSession, folder, shards.columns)
        place = [F.lit(version).alias("_version"), F.col("_block"), F.col("_metadata.row_index").alias("_row")]
        parts.append(rows.select(*columns, *place))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    named = [F.col(name) for name in rows.columns if name not in ("_version", "_block", "_row")]
    return rows.join(blocks, (F.col("_version") == F.col("version")) & (F.col("_block") == F.col("block"))).select(
        *named, "shard", (F.col("_before") + F.col("_row")).alias("slot"))
