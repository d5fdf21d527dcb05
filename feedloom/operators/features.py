"""Ranking features: user, post and user-author views, the live caches, and joins to candidates."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, functions as F

from feedloom.config import DEFAULT_CONFIG
from feedloom.functions.scalars import code_points, epoch_seconds, micros, micros_between, utf8_length


def follower_counts(follows: DataFrame) -> DataFrame:
    """Distinct followers per followee: ``(user_id, follower_count)``."""
    return follows.groupBy(F.col("followee_id").alias("user_id")).agg(
        F.count_distinct("follower_id").alias("follower_count"))


def following_counts(follows: DataFrame) -> DataFrame:
    """Distinct followees per follower: ``(user_id, following_count)``."""
    return follows.groupBy(F.col("follower_id").alias("user_id")).agg(
        F.count_distinct("followee_id").alias("following_count"))


def user_stats(users: DataFrame, follows: DataFrame, posts: DataFrame, interests: DataFrame | None,
               as_of: datetime, engagement: DataFrame | None = None,
               followers: DataFrame | None = None, following: DataFrame | None = None) -> DataFrame:
    """One row per user, inactive users included with zero counts.

    Each count is aggregated on its own before joining users, so no join multiplies edges by
    posts. ``engagement`` (``user_id, avg_engagement_rate``) is optional; without it the rate is
    null. The interest vector is the user's stored vector, null if absent.
    """
    followers = follower_counts(follows) if followers is None else followers
    following = following_counts(follows) if following is None else following
    n_posts = posts.groupBy("user_id").agg(F.count(F.lit(1)).alias("total_posts"))
    out = (users.select("user_id").join(followers, "user_id", "left").join(following, "user_id", "left")
           .join(n_posts, "user_id", "left"))
    if interests is not None:
        out = out.join(interests.select("user_id", F.col("vector").alias("interest_vector")), "user_id", "left")
    else:
        out = out.withColumn("interest_vector", F.lit(None).cast("array<float>"))
    if engagement is not None:
        out = out.join(engagement.select("user_id", "avg_engagement_rate"), "user_id", "left")
    else:
        out = out.withColumn("avg_engagement_rate", F.lit(None).cast("float"))
    return out.select(
        "user_id",
        F.coalesce("follower_count", F.lit(0)).cast("long").alias("follower_count"),
        F.coalesce("following_count", F.lit(0)).cast("long").alias("following_count"),
        F.coalesce("total_posts", F.lit(0)).cast("long").alias("total_posts"),
        F.col("avg_engagement_rate").cast("float"),
        F.col("interest_vector").cast("array<float>"),
        F.lit(as_of).cast("timestamp").alias("event_timestamp"),
    )


def post_stats(posts: DataFrame, follows: DataFrame, post_vectors: DataFrame | None, as_of: datetime,
               followers: DataFrame | None = None) -> DataFrame:
    """One row per post: author, stored likes, media flag, UTF-8 length, author's followers, vector.

    ``has_media`` looks at the media key only; a type without a key is not media.
    """
    followers = follower_counts(follows) if followers is None else followers
    out = posts.select("post_id", F.col("user_id").alias("author_id"), "like_count", "media_key", "content")
    out = out.join(followers.select(F.col("user_id").alias("author_id"), "follower_count"), "author_id", "left")
    if post_vectors is not None:
        out = out.join(post_vectors.select("post_id", F.col("vector").alias("embedding")), "post_id", "left")
    else:
        out = out.withColumn("embedding", F.lit(None).cast("array<float>"))
    return out.select(
        "post_id", "author_id",
        F.col("like_count").cast("long"),
        F.lit(0).cast("long").alias("comment_count"),
        F.when(F.col("media_key").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("long").alias("has_media"),
        utf8_length("content").alias("content_length"),
        F.coalesce("follower_count", F.lit(0)).cast("long").alias("author_follower_count"),
        F.col("embedding").cast("array<float>"),
        F.lit(as_of).cast("timestamp").alias("event_timestamp"),
    )


def user_author_affinity(likes: DataFrame, posts: DataFrame, as_of: datetime) -> DataFrame:
    """Likes per (user, author) scaled by the largest pair count over all pairs, as float.

    Likes of posts missing from ``posts`` are dropped; self-likes count. Likes are first counted
    per post (so a viral post is combined map-side), then mapped to authors. The global maximum
    is a scalar subquery, evaluated once.
    """
    per_post = likes.groupBy("user_id", "post_id").agg(F.count(F.lit(1)).alias("n"))
    authored = per_post.join(posts.select("post_id", F.col("user_id").alias("author_id")), "post_id")
    pairs = authored.groupBy("user_id", "author_id").agg(F.sum("n").alias("interaction_count"))
    top = pairs.select(F.max("interaction_count")).scalar()
    return pairs.select(
        "user_id", "author_id", F.col("interaction_count").cast("long"),
        (F.col("interaction_count").cast("double") / top.cast("double")).cast("float").alias("affinity_score"),
        F.lit(as_of).cast("timestamp").alias("event_timestamp"),
    )


def materialize_latest(snapshots: DataFrame, keys: list[str], start: datetime, end: datetime) -> DataFrame:
    """Latest row per entity among snapshot rows stamped within [start, end] (both inclusive).

    The per-entity group holds one row per snapshot, so it stays small.
    """
    inside = snapshots.where((F.col("event_timestamp") >= F.lit(start)) & (F.col("event_timestamp") <= F.lit(end)))
    others = [c for c in snapshots.columns if c not in keys]
    latest = inside.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col("event_timestamp")).alias("_r"))
    return latest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others])


def post_cache_entries(posts: DataFrame, likes: DataFrame, as_of: datetime) -> DataFrame:
    """The post cache as written: one entry per post, last written at creation or at its latest
    like up to ``as_of``. Content length here counts code points (the cache's unit)."""
    now = F.lit(as_of).cast("timestamp")
    last_like = (likes.where(F.col("created_at") <= now).groupBy("post_id")
                 .agg(F.max("created_at").alias("last_like")))
    created = F.when(F.col("created_at") <= now, F.col("created_at"))
    p = posts.join(last_like, "post_id", "left").withColumn("updated_at", F.greatest(created, F.col("last_like")))
    return p.where(F.col("updated_at").isNotNull()).select(
        "post_id",
        F.col("like_count").cast("double"),
        epoch_seconds("created_at").alias("created_at_ts"),
        code_points("content").cast("double").alias("content_length"),
        F.when(F.col("media_key").isNotNull(), F.lit(1.0)).otherwise(F.lit(0.0)).alias("has_media"),
        "updated_at",
    )


def post_feature_cache(posts: DataFrame, likes: DataFrame, as_of: datetime,
                       ttl: timedelta = DEFAULT_CONFIG.post_cache_ttl) -> DataFrame:
    """Live post cache entries at ``as_of``: written at creation and at each like, living ``ttl``."""
    now = F.lit(as_of).cast("timestamp")
    entries = post_cache_entries(posts, likes, as_of)
    return entries.where(micros_between(now, "updated_at") <= F.lit(micros(ttl)))


def user_feature_cache(users: DataFrame, as_of: datetime, ttl: timedelta = DEFAULT_CONFIG.user_cache_ttl) -> DataFrame:
    """Live user cache entries: zero features written once at registration, living ``ttl``."""
    now = F.lit(as_of).cast("timestamp")
    live = users.where((F.col("created_at") <= now) & (micros_between(now, "created_at") <= F.lit(micros(ttl))))
    return live.select("user_id", F.lit(0.0).alias("follow_count"), F.lit(0.0).alias("post_count"),
                       F.lit(0.0).alias("avg_engagement"), F.col("created_at").alias("updated_at"))


USER_FEATURES = ["follower_count", "following_count", "total_posts", "avg_engagement_rate", "interest_vector"]
POST_FEATURES = ["author_id", "like_count", "comment_count", "has_media", "content_length", "author_follower_count",
                 "embedding"]


def join_ranking_features(candidates: DataFrame, user_view: DataFrame, post_view: DataFrame) -> DataFrame:
    """Attach the five user and seven post features; missing entities give nulls and the row stays."""
    u = user_view.select(F.col("user_id").alias("viewer_id"), *USER_FEATURES)
    p = post_view.select("post_id", *POST_FEATURES)
    return candidates.join(u, "viewer_id", "left").join(p, "post_id", "left")


def join_affinity(candidates: DataFrame, affinity: DataFrame, authors: DataFrame | None = None) -> DataFrame:
    """Attach ``affinity_score`` of (viewer, author) as double and ``interaction_count``, 0 with no author or no pair.

    ``authors`` maps ``post_id`` to ``author_id`` when the candidates do not carry it.
    """
    c = candidates
    if "author_id" not in c.columns:
        c = c.join(authors.select("post_id", "author_id"), "post_id", "left")
    a = affinity.select(F.col("user_id").alias("viewer_id"), "author_id", F.col("affinity_score").alias("_aff"),
                        F.col("interaction_count").alias("_n"))
    return c.join(a, ["viewer_id", "author_id"], "left").withColumn(
        "affinity_score", F.coalesce(F.col("_aff").cast("double"), F.lit(0.0))).withColumn(
        "interaction_count", F.coalesce("_n", F.lit(0))).drop("_aff", "_n")


def join_cached_features(candidates: DataFrame, user_cache: DataFrame, post_cache: DataFrame) -> DataFrame:
    """Fallback features from the live caches; absent or expired entries give nulls."""
    u = user_cache.select(F.col("user_id").alias("viewer_id"), "follow_count", "post_count", "avg_engagement")
    p = post_cache.select("post_id", "like_count", "created_at_ts", "content_length", "has_media")
    return candidates.join(u, "viewer_id", "left").join(p, "post_id", "left")
