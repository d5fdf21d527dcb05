"""Feature jobs: the user, post and user-author views, their snapshots and online views, the
live caches, and the joins that attach features to served (viewer, post) candidates."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from feedloom.config import DEFAULT_AS_OF, DEFAULT_CONFIG, FeedConfig
from feedloom.operators import features as ft
from feedloom.operators.similarity import topic_similarity
from feedloom.operators import ranking as rk
from feedloom.plans.feed import impression_candidates
from feedloom.plans.sql_parts import (
    AFFINITY_VIEW, AS_OF_TS, FOLLOWER_COUNTS, POST_CACHE, POST_STATS_VIEW, SERVED, SIMILARITY, USER_CACHE,
    USER_STATS_VIEW, pclick_sql, with_ctes,
)
from feedloom.session import new_work_dir
from feedloom.sources import schemas
from feedloom.sources.sinks import read_snapshots, write_snapshot
from feedloom.sources.tables import Tables


def views(t: Tables, as_of: datetime) -> dict[str, DataFrame]:
    """The three feature views under one timestamp, sharing one follower-count aggregate."""
    followers = ft.follower_counts(t.follows)
    return {
        "user_stats": ft.user_stats(t.users, t.follows, t.posts, t.interest_vectors, as_of, followers=followers),
        "post_stats": ft.post_stats(t.posts, t.follows, t.post_vectors, as_of, followers=followers),
        "user_author_affinity": ft.user_author_affinity(t.likes, t.posts, as_of),
    }


def run_user_stats(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per-user counts of followers, followees and posts, engagement rate and interest vector."""
    t = Tables(spark, root)
    return ft.user_stats(t.users, t.follows, t.posts, t.interest_vectors, as_of)


def run_post_stats(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Per-post author, likes, media flag, byte length, author's followers and vector."""
    t = Tables(spark, root)
    return ft.post_stats(t.posts, t.follows, t.post_vectors, as_of)


def run_user_author_affinity(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Likes per (user, author) scaled by the largest pair count."""
    t = Tables(spark, root)
    return ft.user_author_affinity(t.likes, t.posts, as_of)


VIEW_SCHEMAS = {
    "user_stats": (schemas.USER_STATS, ["user_id"]),
    "post_stats": (schemas.POST_STATS, ["post_id"]),
    "user_author_affinity": (schemas.USER_AUTHOR_AFFINITY, ["user_id", "author_id"]),
}


def refresh_features(spark: SparkSession, t: Tables, as_of: datetime, store: str,
                     cfg: FeedConfig = DEFAULT_CONFIG) -> DataFrame:
    """Build, snapshot and materialize all three views under one ``as_of``.

    Each view is written as a snapshot partition keyed by its timestamp under ``store``, read
    back with its declared schema, and its latest row per entity within the materialization
    window is written as a new version of the online view. Returns one row per view with the
    row count of the snapshot taken now.
    """
    counts = []
    start, end = as_of - cfg.materialize_before, as_of + cfg.materialize_after
    for name, df in views(t, as_of).items():
        schema, keys = VIEW_SCHEMAS[name]
        snap_path = f"{store}/snapshots/{name}"
        write_snapshot(df, snap_path, schema)
        snaps = read_snapshots(spark, snap_path, schema, start, end)
        online = ft.materialize_latest(snaps, keys, start, end)
        online.write.mode("errorifexists").parquet(f"{store}/online/{name}/{as_of.strftime('%Y%m%dT%H%M%S')}")
        now_rows = snaps.where(F.col("event_timestamp") == F.lit(as_of))
        counts.append(now_rows.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("view"), "rows", F.lit(as_of).cast("timestamp").alias("event_timestamp")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def run_refresh_features(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF,
                         store: str | None = None) -> DataFrame:
    """Snapshot and materialize the three feature views; one summary row per view."""
    store = store or new_work_dir(spark, "feature-store")
    return refresh_features(spark, Tables(spark, root), as_of, store)


def run_post_feature_cache(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Live post cache entries: written at creation and at each like, expiring after 2 hours."""
    t = Tables(spark, root)
    return ft.post_feature_cache(t.posts, t.likes, as_of)


def run_user_feature_cache(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Live user cache entries: zero features at registration, expiring after one hour."""
    return ft.user_feature_cache(Tables(spark, root).users, as_of)


def run_join_ranking_features(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The served (viewer, post) pairs with the user and post feature views attached."""
    t = Tables(spark, root)
    v = views(t, as_of)
    return ft.join_ranking_features(impression_candidates(t), v["user_stats"], v["post_stats"]).select(
        "viewer_id", "post_id", *ft.USER_FEATURES, *ft.POST_FEATURES)


def run_join_affinity(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The served pairs with the post's author and the viewer-to-author affinity."""
    t = Tables(spark, root)
    authors = t.posts.select("post_id", F.col("user_id").alias("author_id"))
    aff = ft.user_author_affinity(t.likes, t.posts, as_of)
    return ft.join_affinity(impression_candidates(t), aff, authors).select(
        "viewer_id", "post_id", "author_id", "affinity_score")


def run_join_cached_features(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The served pairs with the live user and post cache entries attached."""
    t = Tables(spark, root)
    uc = ft.user_feature_cache(t.users, as_of)
    pc = ft.post_feature_cache(t.posts, t.likes, as_of)
    return ft.join_cached_features(impression_candidates(t), uc, pc).select(
        "viewer_id", "post_id", "follow_count", "post_count", "avg_engagement", "like_count", "created_at_ts",
        "content_length", "has_media")


def run_topic_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Cosine between each served pair's interest vector and post vector, 0.0 when unusable."""
    t = Tables(spark, root)
    return topic_similarity(impression_candidates(t), t.interest_vectors, t.post_vectors).select(
        "viewer_id", "post_id", "similarity")


def run_score_pclick(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Click score of every served pair from the feature views, affinity and similarity.

    The post view carries no creation time and there is no cached engagement, so recency is
    1.0 and the affinity fallback skips the cache.
    """
    t = Tables(spark, root)
    v = views(t, as_of)
    featured = ft.join_ranking_features(impression_candidates(t), v["user_stats"], v["post_stats"])
    featured = ft.join_affinity(featured, v["user_author_affinity"])
    featured = topic_similarity(featured, t.interest_vectors, t.post_vectors)
    return rk.score_pclick(featured, as_of).select("viewer_id", "post_id", "rank_score")


USER_STATS_SQL = with_ctes(FOLLOWER_COUNTS, USER_STATS_VIEW) + "SELECT * FROM user_stats"

POST_STATS_SQL = with_ctes(FOLLOWER_COUNTS, POST_STATS_VIEW) + "SELECT * FROM post_stats"

USER_AUTHOR_AFFINITY_SQL = with_ctes(AFFINITY_VIEW) + "SELECT * FROM user_author_affinity"

REFRESH_FEATURES_SQL = f"""SELECT 'user_stats' AS view, (SELECT count(*) FROM users) AS rows, {AS_OF_TS} AS event_timestamp
UNION ALL SELECT 'post_stats', (SELECT count(*) FROM posts), {AS_OF_TS}
UNION ALL SELECT 'user_author_affinity',
  (SELECT count(*) FROM (SELECT DISTINCT l.user_id, p.user_id FROM likes l JOIN posts p ON p.post_id = l.post_id)), {AS_OF_TS}"""

POST_FEATURE_CACHE_SQL = with_ctes(POST_CACHE) + "SELECT * FROM post_cache"

USER_FEATURE_CACHE_SQL = with_ctes(USER_CACHE) + "SELECT * FROM user_cache"

JOIN_RANKING_FEATURES_SQL = with_ctes(FOLLOWER_COUNTS, USER_STATS_VIEW, POST_STATS_VIEW, SERVED) + """SELECT s.viewer_id, s.post_id,
  u.follower_count, u.following_count, u.total_posts, u.avg_engagement_rate, u.interest_vector,
  p.author_id, p.like_count, p.comment_count, p.has_media, p.content_length, p.author_follower_count, p.embedding
FROM served s LEFT JOIN user_stats u ON u.user_id = s.viewer_id LEFT JOIN post_stats p ON p.post_id = s.post_id"""

JOIN_AFFINITY_SQL = with_ctes(AFFINITY_VIEW, SERVED) + """SELECT s.viewer_id, s.post_id, p.user_id AS author_id,
  coalesce(CAST(a.affinity_score AS DOUBLE), 0.0) AS affinity_score
FROM served s LEFT JOIN posts p ON p.post_id = s.post_id
LEFT JOIN user_author_affinity a ON a.user_id = s.viewer_id AND a.author_id = p.user_id"""

JOIN_CACHED_FEATURES_SQL = with_ctes(USER_CACHE, POST_CACHE, SERVED) + """SELECT s.viewer_id, s.post_id,
  u.follow_count, u.post_count, u.avg_engagement, p.like_count, p.created_at_ts, p.content_length, p.has_media
FROM served s LEFT JOIN user_cache u ON u.user_id = s.viewer_id LEFT JOIN post_cache p ON p.post_id = s.post_id"""

TOPIC_SIMILARITY_SQL = with_ctes(SERVED, SIMILARITY) + "SELECT viewer_id, post_id, similarity FROM sims"

SCORE_PCLICK_SQL = with_ctes(FOLLOWER_COUNTS, USER_STATS_VIEW, POST_STATS_VIEW, AFFINITY_VIEW, SERVED, SIMILARITY) + f"""SELECT s.viewer_id, s.post_id,
  {pclick_sql('NULL', 'p.like_count', 'p.has_media', 'coalesce(CAST(a.affinity_score AS DOUBLE), 0.0)', 'u.avg_engagement_rate', 'NULL', 'x.similarity')} AS rank_score
FROM served s LEFT JOIN user_stats u ON u.user_id = s.viewer_id LEFT JOIN post_stats p ON p.post_id = s.post_id
LEFT JOIN user_author_affinity a ON a.user_id = s.viewer_id AND a.author_id = p.author_id
LEFT JOIN sims x ON x.viewer_id = s.viewer_id AND x.post_id = s.post_id"""
