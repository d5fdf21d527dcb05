"""New values of the feature views after a batch of follow, unfollow and like calls, from the calls alone.

Each function takes a view as it was and returns only the rows that change: their keys, the counts as they are
now, and ``old`` with the counts before. Calls are few beside the views, so the views are read but not
shuffled while Spark finds the calls small enough to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

USER_COUNTS = ["follower_count", "following_count"]
POST_COUNTS = ["like_count", "author_follower_count"]
PAIR_VALUES = ["interaction_count", "affinity_score"]


def edge_changes(follows: DataFrame, applied: DataFrame) -> DataFrame:
    """Edges that the calls left added (``change`` 1) or removed (-1); ``applied`` comes from ``apply_follows``."""
    edge = ["follower_id", "followee_id"]
    after = applied.where("effect IS NOT NULL").groupBy(*edge).agg(F.max_by("effect", "seq").cast("int").alias("after"))
    before = follows.select(*edge).join(after, edge, "left_semi").distinct().withColumn("before", F.lit(1))
    change = F.col("after") - F.coalesce("before", F.lit(0))
    return after.join(before, edge, "left").select(*edge, change.alias("change")).where("change <> 0")


def _raised(view: DataFrame, keys: list[str], counts: list[str]) -> DataFrame:
    """``view`` with its counts raised by the columns ``more_<count>``, where any of these isn't 0."""
    more = {name: F.coalesce(f"more_{name}", F.lit(0)) for name in counts}
    changed = F.greatest(*[F.abs(n) for n in more.values()]) > 0
    return view.where(changed).select(*keys, *[(F.col(name) + n).alias(name) for name, n in more.items()],
                                      F.struct(*counts).alias("old"))


def changed_users(view: DataFrame, edges: DataFrame) -> DataFrame:
    """Users who gained or lost followers or followees."""
    ends = [F.struct(F.col(end).alias("user_id"), *[F.when(F.lit(name == count), F.col("change")).otherwise(0).alias(f"more_{name}")
                                                    for name in USER_COUNTS])
            for end, count in zip(("followee_id", "follower_id"), USER_COUNTS)]
    more = edges.select(F.inline(F.array(*ends))).groupBy("user_id").agg(*[F.sum(f"more_{n}").alias(f"more_{n}") for n in USER_COUNTS])
    return _raised(view.join(more, "user_id"), ["user_id"], USER_COUNTS)


def changed_posts(view: DataFrame, edges: DataFrame, new_likes: DataFrame) -> DataFrame:
    """Posts that gained likes, and all posts of authors whose number of followers changed."""
    likes = new_likes.groupBy("post_id").agg(F.count("*").alias("more_like_count"))
    followers = edges.groupBy(F.col("followee_id").alias("author_id")).agg(F.sum("change").alias("more_author_follower_count"))
    return _raised(view.join(likes, "post_id", "left").join(followers, "author_id", "left"), ["post_id"], POST_COUNTS)


def changed_pairs(view: DataFrame, new_likes: DataFrame, posts: DataFrame) -> DataFrame:
    """Pairs of user and author with new likes; every pair whose score moves, if the largest count grew.

    A pair that the view lacks has zeros in ``old``.
    """
    pair = ["user_id", "author_id"]
    authors = posts.select("post_id", F.col("user_id").alias("author_id"))
    more = new_likes.select("user_id", "post_id").join(authors, "post_id").groupBy(*pair).agg(F.count("*").alias("more"))
    old = F.struct(*PAIR_VALUES).alias("old")
    known = view.join(more.select(*pair), pair).select(*pair, old)
    none = F.struct(F.lit(0).cast("long").alias("interaction_count"), F.lit(0).cast("float").alias("affinity_score"))
    liked = more.join(known, pair, "left").withColumn("old", F.coalesce("old", none)).select(
        *pair, (F.col("old.interaction_count") + F.col("more")).alias("interaction_count"), "old")
    others = view.join(more, pair, "left_anti").select(*pair, "interaction_count", old)

    top_before = F.coalesce(view.select(F.max("interaction_count")).scalar(), F.lit(0))
    top = F.greatest(top_before, liked.select(F.max("interaction_count")).scalar())
    score = (F.col("interaction_count").cast("double") / top.cast("double")).cast("float")
    scored = liked.unionByName(others.where(top > top_before)).withColumn("affinity_score", score)
    return scored.where("interaction_count <> old.interaction_count OR affinity_score <> old.affinity_score").select(
        *pair, *PAIR_VALUES, "old")


def changed_values(rows: DataFrame, view: str, entity: str, names: list[str]) -> DataFrame:
    """One row per value that changed: view, entity_id, author_id ('' but for pairs), feature, old_value, new_value."""
    values = [F.struct(F.lit(name).alias("feature"), F.col(f"old.{name}").cast("double").alias("old_value"),
                       F.col(name).cast("double").alias("new_value")) for name in names]
    author = F.col("author_id") if "author_id" in rows.columns else F.lit("")
    return rows.select(F.lit(view).alias("view"), F.col(entity).alias("entity_id"), author.alias("author_id"),
                       F.inline(F.array(*values))).where("old_value <> new_value")
