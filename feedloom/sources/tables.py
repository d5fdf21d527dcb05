"""Access to the stored tables of one data root, read with declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from feedloom.sources import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of one stored table with its declared schema."""
    from feedloom.session import apply_settings

    apply_settings(spark)
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one stored table, file by file in arrival order.

    A root may hold one Parquet file per table or a folder of files per table; a file glob
    covers both, and the file source tracks which files it has already processed.
    """
    from feedloom.session import apply_settings

    apply_settings(spark)
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(root, name)
    # The file source needs a glob or a folder; a glob on the last letter matches the file
    # itself and also every part file of a folder of that name.
    return reader.parquet(path[:-1] + "[t]" if not path.endswith("/") else path)


class Tables:
    """Lazy, typed handles on every table under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        from feedloom.session import apply_settings

        # Time arithmetic, dates and snapshot keys assume the UTC session zone.
        apply_settings(spark)
        self.spark = spark
        self.root = root.rstrip("/")

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def users(self) -> DataFrame:
        return self.read("users")

    @cached_property
    def user_requests(self) -> DataFrame:
        return self.read("user_requests")

    @cached_property
    def follows(self) -> DataFrame:
        return self.read("follows")

    @cached_property
    def posts(self) -> DataFrame:
        return self.read("posts")

    @cached_property
    def post_requests(self) -> DataFrame:
        return self.read("post_requests")

    @cached_property
    def likes(self) -> DataFrame:
        return self.read("likes")

    @cached_property
    def action_requests(self) -> DataFrame:
        return self.read("action_requests")

    @cached_property
    def post_events(self) -> DataFrame:
        return self.read("post_events")

    @cached_property
    def impressions(self) -> DataFrame:
        return self.read("impressions")

    @cached_property
    def post_vectors(self) -> DataFrame:
        return self.read("post_vectors")

    @cached_property
    def interest_vectors(self) -> DataFrame:
        return self.read("interest_vectors")

    @cached_property
    def feed_requests(self) -> DataFrame:
        return self.read("feed_requests")
