"""Sinks: message logs, date-partitioned appends, feature snapshots and versioned tables.

Upserts on plain Parquet never overwrite the folder being read: each write goes to a new
version folder, and readers resolve the newest version.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

MESSAGE_SCHEMA = T.StructType([T.StructField("value", T.StringType(), True)])


def write_messages(df: DataFrame, path: str, mode: str = "append") -> None:
    """Append rows as JSON messages (one ``value`` per row), as a message topic would carry them."""
    df.select(F.to_json(F.struct(*df.columns)).alias("value")).write.mode(mode).parquet(path)


def read_messages(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Decode JSON messages written by ``write_messages`` with a declared schema."""
    raw = spark.read.schema(MESSAGE_SCHEMA).parquet(path)
    return raw.select(F.from_json("value", schema).alias("m")).select("m.*")


def write_snapshot(df: DataFrame, path: str, schema: T.StructType) -> None:
    """Write one feature snapshot partition keyed by its ``event_timestamp``.

    Dynamic partition overwrite replaces only the snapshot being written, so history stays. An
    empty result writes nothing and leaves earlier snapshots to serve.
    """
    typed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    keyed = typed.withColumn("snapshot_id", F.date_format("event_timestamp", "yyyyMMdd'T'HHmmss"))
    (keyed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("snapshot_id").parquet(path))


def read_snapshots(spark: SparkSession, path: str, schema: T.StructType, start: datetime | None = None,
                   end: datetime | None = None) -> DataFrame:
    """Snapshot rows of a feature view, typed by its declared schema.

    ``start`` and ``end`` (inclusive) leave out whole snapshots by their partition, unread.
    """
    full = T.StructType(schema.fields + [T.StructField("snapshot_id", T.StringType(), True)])
    rows = spark.read.schema(full).parquet(path)
    if start is not None:
        rows = rows.where(F.col("snapshot_id") >= f"{start:%Y%m%dT%H%M%S}")
    if end is not None:
        rows = rows.where(F.col("snapshot_id") <= f"{end:%Y%m%dT%H%M%S}")
    return rows.select(*schema.fieldNames())


def write_version(df: DataFrame, table_root: str, version: int) -> str:
    """Write a complete new version of a table; returns its folder."""
    path = f"{table_root}/v{version:08d}"
    df.write.mode("errorifexists").parquet(path)
    return path
