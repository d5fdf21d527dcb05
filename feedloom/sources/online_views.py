"""Feature views that are served online and updated in place of being rebuilt.

The first batch of a view holds all its rows. Later batches hold changed rows only, and in them only the columns
that changed: a null keeps the earlier value, so no vector is copied because a count moved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from feedloom.sources.change_log import ChangeLog


class OnlineView:
    """A view of ``schema`` with one row per ``keys``, kept under ``folder``."""

    def __init__(self, folder: str, schema: T.StructType, keys: list[str]):
        self.schema, self.keys = schema, keys
        columns = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in schema)
        self.log = ChangeLog(folder, columns, keys[0], self._latest)

    def _latest(self, rows: DataFrame) -> DataFrame:
        values = [name for name in self.schema.fieldNames() if name not in self.keys]
        latest = [F.max_by(name, F.when(F.col(name).isNotNull(), F.col("batch"))).alias(name) for name in values]
        return rows.groupBy(*self.keys).agg(*latest)

    def is_empty(self, spark: SparkSession) -> bool:
        return self.log.last_batch(spark) is None

    def write(self, rows: DataFrame, batch: int) -> None:
        """Write a batch: all rows as batch 0, then changes, which may lack columns. A repeated batch replaces itself."""
        missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema if f.name not in rows.columns]
        self.log.add(rows.select("*", *missing), batch)

    def read(self, spark: SparkSession, batch: int | None = None) -> DataFrame:
        """The view after ``batch``; by default after the latest."""
        return self._latest(self.log.read(spark, self.log.last_batch(spark) if batch is None else batch))
