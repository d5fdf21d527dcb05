"""Tables and files that operators write to the session's shared work folder."""

from __future__ import annotations

from urllib.parse import urlparse

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession

from feedloom.session import new_work_dir, ship_package

# Python workers receive a few thousand texts at a time; this bound keeps batches of long ones small.
BATCH_BYTES = 16 << 20


def prepared(spark: SparkSession) -> SparkSession:
    """Make the package importable in Python workers and bound the batches they receive."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4000")
    return spark


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    What follows starts from the written files, so a lost executor costs no recomputation of the
    steps before, and several readers share one result.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def file_system(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system behind a folder's address, and the folder's path in it."""
    if not urlparse(uri).scheme:
        return pafs.LocalFileSystem(), uri
    return pafs.FileSystem.from_uri(uri)
