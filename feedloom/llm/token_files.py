"""Token ids as flat binary files with 64-bit document offsets, for readers that map them into memory.

A folder holds, for each part, ``<name>.ids`` (little-endian unsigned integers, the documents one
after another) and ``<name>.index`` (signed 64-bit pairs: a document's id and the number of ids
before it in the whole folder). Parts follow each other in ascending order of document id.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from feedloom.llm.storage import file_system, prepared
from feedloom.llm.tokens import word_tokenizer

NO_ID = np.iinfo(np.int64).min
PARTS = "part long, name string, n_docs long, n_tokens long, id_bytes long"


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str) -> DataFrame:
    """Encode whole texts into files under ``folder``; returns the parts with their bases.

    Documents are stored in ascending doc_id order, null first; repeated ids keep all their rows,
    ordered by text. A null text is the end id alone. A task names its files anew in each
    attempt, and only files of attempts that ended well are listed, so retries leave no trace in
    the result. One small row per part reaches the driver, where prefix sums give each part's base.
    """
    spark = prepared(docs.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = file_system(folder)
        part, tokenizer = TaskContext.get().partitionId(), word_tokenizer(tokenizer_path)
        name, width = f"{part:08d}-{uuid.uuid4().hex[:8]}", tokenizer.type.itemsize
        store.create_dir(root, recursive=True)
        n_docs = n_tokens = 0
        with store.open_output_stream(f"{root}/{name}.ids") as ids, store.open_output_stream(f"{root}/{name}.sizes") as sizes:
            for batch in batches:
                found = [tokenizer.encode(text.as_py()) for text in batch.column("text")]
                each = np.fromiter(map(len, found), "<i8", len(found)) // width
                doc_ids = batch.column("doc_id").fill_null(int(NO_ID)).to_numpy(zero_copy_only=False)
                ids.write(b"".join(found))
                sizes.write(np.column_stack([doc_ids.astype("<i8"), each]).tobytes())
                n_docs, n_tokens = n_docs + len(found), n_tokens + int(each.sum())
        if n_docs:
            yield pa.RecordBatch.from_pylist([{"part": part, "name": name, "n_docs": n_docs, "n_tokens": n_tokens,
                                               "id_bytes": width}])

    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = narrow.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    written = ordered.mapInArrow(write, PARTS).collect()
    written.sort(key=lambda row: row.part)
    bases = accumulate((row.n_tokens for row in written), initial=0)
    parts = [(*row, base) for row, base in zip(written, bases)]
    listed = spark.createDataFrame(parts, f"{PARTS}, base long").repartition(max(1, len(parts)), "part")

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = file_system(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(f"{root}/{row['name']}.sizes") as file:
                    pairs = np.frombuffer(file.read(), "<i8").reshape(-1, 2).copy()
                pairs[:, 1] = row["base"] + np.cumsum(pairs[:, 1]) - pairs[:, 1]
                with store.open_output_stream(f"{root}/{row['name']}.index") as file:
                    file.write(pairs.tobytes())
            yield batch

    done = listed.mapInArrow(index, listed.schema).collect()
    return spark.createDataFrame(done, listed.schema)


def mapped(store, path: str, kind: str) -> np.ndarray:
    """A file's integers; local files are mapped into memory, others are read."""
    if store.type_name == "local":
        return np.memmap(path, kind, "r")
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read(), kind)


def read_token_files(spark: SparkSession, folder: str, parts: DataFrame) -> DataFrame:
    """Read every document back: doc_id, start, n_tokens, ids_crc32 (over 32-bit little-endian ids)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = file_system(folder)
        for batch in batches:
            for row in batch.to_pylist():
                ids = mapped(store, f"{root}/{row['name']}.ids", f"<u{row['id_bytes']}")
                pairs = mapped(store, f"{root}/{row['name']}.index", "<i8").reshape(-1, 2)
                starts = np.append(pairs[:, 1], row["base"] + row["n_tokens"])
                local = (starts - row["base"]).tolist()
                sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(local, local[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(pairs[:, 0], mask=pairs[:, 0] == NO_ID), pa.array(starts[:-1]), pa.array(np.diff(starts)),
                     pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = parts.repartition(max(1, parts.count()), "part")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
