"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before it left. All but the last return documents with their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from feedloom.llm import mixing, packing, passages, rules, simhash
from feedloom.llm.queries import tokenizer_path
from feedloom.llm.storage import stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    return rules.kept_by_rules(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    return simhash.without_near_duplicates(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Texts without the passages that repeat; documents of which nothing is left go."""
    left = passages.without_repeats(docs).where("n_removed = 0 OR n_removed < n_words")
    return left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents drawn so that sources have their target shares; some repeat."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids cut into sequences of 4096, one row per piece of a document."""
    # Workers keep their words after this stage, beside what other stages need.
    return packing.packed_pieces(docs, tokenizer_path(), most_words=200_000)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near-duplicates", keep_one_of_each_group),
    ("repeated passages", remove_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``; each stage's result is stored before the next."""
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
