"""The operators applied to a folder of tables: functions of (spark, folder) that return DataFrames."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from feedloom.llm import mixing, packing, passages, quality, rules, search, sharding, simhash, suffixes, token_files, vectors
from feedloom.llm.storage import prepared
from feedloom.llm.words import SPACE
from feedloom.session import new_work_dir

TOKENIZER = "word_bpe_49k.json"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return prepared(spark).read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def tokenizer_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def run_vector_links(spark: SparkSession, root: str) -> DataFrame:
    """Link vectors of equal label with a cosine of at least 0.93 and keep one of each component."""
    return vectors.linked_vectors(table(spark, root, "embeddings"))


def run_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document with a classifier that learned from the labels not held out."""
    docs, labels = table(spark, root, "documents"), table(spark, root, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = quality.train(docs, labels.where(~held_out))
    return quality.scored(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def run_source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of all sources takes of each document."""
    plan = mixing.planned(table(spark, root, "documents"))
    return mixing.usage(plan, mixing.mixed(plan))


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group documents whose fingerprints differ in at most four bits."""
    groups = simhash.near_duplicates(table(spark, root, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def run_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Count the features that quality rules use, and say which documents stay."""
    verdict = [F.col(f"verdict.{name}") for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                                     "base_failed", "kept")]
    return rules.judged(table(spark, root, "documents"), ["doc_id"]).select("doc_id", *verdict)


def run_packing(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens; digests stand for the ids."""
    pieces = packing.packed_pieces(table(spark, root, "documents"), tokenizer_path())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def run_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Remove passages of 35 words or more that repeat; a digest stands for the words left."""
    left = passages.without_repeats(table(spark, root, "documents").select("doc_id", "text"))
    words = F.array_join(F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(f"[^{SPACE}]+"), F.lit(0)), " ")
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def run_repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """Remove strings of 50 bytes or more that an earlier document has; a digest stands for the bytes left."""
    left = suffixes.without_earlier(table(spark, root, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def run_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents' token ids as binary files and read them back."""
    folder = new_work_dir(spark, "token-files")
    parts = token_files.write_token_files(table(spark, root, "documents"), folder, tokenizer_path())
    return token_files.read_token_files(spark, folder, parts)


def run_ranked_search(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item."""
    return search.ranked_documents(table(spark, root, "documents"), table(spark, root, "benchmark"))


def run_even_shards(spark: SparkSession, root: str) -> DataFrame:
    """Deal all documents to 40 shards of near equal bytes, and read their places back from the files."""
    shards = sharding.evenly_sharded(table(spark, root, "documents"), new_work_dir(spark, "shards"), 40)
    digest = F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32")
    return sharding.placed_documents(shards, "doc_id", sharding.document_bytes().alias("size"), digest).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
