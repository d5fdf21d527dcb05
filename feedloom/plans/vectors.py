"""Vector-store jobs: embedding posts, upserting embeddings, resolving and rebuilding interests."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, functions as F

from feedloom.config import DEFAULT_AS_OF, DEFAULT_CONFIG
from feedloom.operators import embedding as em
from feedloom.session import new_work_dir
from feedloom.sources.sinks import write_version
from feedloom.sources.tables import Tables


def run_embed_posts(spark: SparkSession, root: str) -> DataFrame:
    """A 384-value unit embedding of every post with author, time and preview."""
    return em.embed_posts(Tables(spark, root).posts)


def recent_updates(t: Tables, as_of: datetime, window: timedelta = timedelta(hours=24)) -> DataFrame:
    """Embeddings of posts created within ``window`` before ``as_of``."""
    recent = t.posts.where((F.col("created_at") >= F.lit(as_of - window)) & (F.col("created_at") <= F.lit(as_of)))
    return em.embed_posts(recent)


def run_upsert_post_vectors(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF,
                            store: str | None = None) -> DataFrame:
    """Merge the last day's embeddings into the vector store as a new table version."""
    t = Tables(spark, root)
    store = store or new_work_dir(spark, "post-vectors")
    merged = em.upsert_vectors(t.post_vectors, recent_updates(t, as_of))
    path = write_version(merged, store, 1)
    return spark.read.parquet(path).select(*em.VECTOR_COLUMNS)


def run_resolve_interest_vectors(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF,
                                 store: str | None = None) -> DataFrame:
    """Every user's interest vector; cold-start vectors are saved to a new store version."""
    t = Tables(spark, root)
    store = store or new_work_dir(spark, "interest-vectors")
    resolved = em.resolve_interest_vectors(t.users, t.interest_vectors, as_of)
    resolved.write.mode("errorifexists").parquet(f"{store}/resolved")
    resolved = spark.read.parquet(f"{store}/resolved")
    cold = resolved.where("is_cold_start").select("user_id", "vector", "updated_at")
    kept = t.interest_vectors.join(cold.select("user_id"), "user_id", "left_anti")
    write_version(kept.unionByName(cold), store, 1)
    return resolved.select("user_id", "vector", "updated_at", "is_cold_start")


def run_interest_from_likes(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Interest vectors rebuilt as the decaying average of liked posts' vectors."""
    t = Tables(spark, root)
    return em.interests_from_likes(t.likes, t.post_vectors, as_of, dim=DEFAULT_CONFIG.dim)


RESOLVE_INTEREST_STORED_SQL = """SELECT u.user_id, iv.vector, iv.updated_at, false AS is_cold_start
FROM users u JOIN interest_vectors iv ON iv.user_id = u.user_id
WHERE epoch_us(TIMESTAMPTZ '2026-03-01 00:00:00+00') - epoch_us(iv.updated_at) <= 86400000000"""
