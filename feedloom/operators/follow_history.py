"""The follow graph as it stood at any moment, from the follows and unfollows that made it.

A change is a row of ``CHANGES``. Every change is kept, because one that lands late can still alter what held
between two others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from feedloom.config import DEFAULT_CONFIG
from feedloom.operators.history import counts_before
from feedloom.operators.hot_keys import join_hot_keys

CHANGES = "author_id string, viewer_id string, changed_at timestamp, seq long, follows boolean"
CHANGE_COLUMNS = ["author_id", "viewer_id", "changed_at", "seq", "follows"]


def stored_follows(follows: DataFrame) -> DataFrame:
    """Changes behind the stored edges. Their ``seq`` of -1 places them before calls of the same instant."""
    return follows.select(F.col("followee_id").alias("author_id"), F.col("follower_id").alias("viewer_id"),
                          F.col("created_at").alias("changed_at"), F.lit(-1).cast("long").alias("seq"), F.lit(True).alias("follows"))


def called_changes(actions: DataFrame) -> DataFrame:
    """Changes that follow and unfollow calls ask for, apart from follows of oneself."""
    calls = actions.where(F.col("action").isin("follow", "unfollow")).select(
        F.col("target_id").alias("author_id"), F.col("user_id").alias("viewer_id"), F.col("requested_at").alias("changed_at"),
        "seq", (F.col("action") == "follow").alias("follows"))
    return calls.where(~F.col("follows") | (F.col("author_id") != F.col("viewer_id")))


def between_known_users(changes: DataFrame, users: DataFrame) -> DataFrame:
    """Changes without the called follows (``seq`` of 0 or more) that name an unknown user."""
    called = F.col("follows") & (F.col("seq") >= 0)
    known = changes.where(called)
    for end in ("author_id", "viewer_id"):
        known = known.join(users.select(F.col("user_id").alias(end)).distinct(), end, "left_semi")
    return changes.where(~called).unionByName(known)


def follow_intervals(changes: DataFrame) -> DataFrame:
    """When each edge was live: author_id, viewer_id, since, until (exclusive; null while it lasts).

    An edge is live while its latest change is a follow. Repeated follows give intervals that meet.
    Copies of a change have no effect.
    """
    following = F.lead("changed_at").over(Window.partitionBy("author_id", "viewer_id").orderBy("changed_at", "seq"))
    spans = changes.withColumn("until", following).where(F.col("follows") & (F.col("until").isNull() | (F.col("until") > F.col("changed_at"))))
    return spans.select("author_id", "viewer_id", F.col("changed_at").alias("since"), "until")


def followers_at(moments: DataFrame, intervals: DataFrame) -> DataFrame:
    """How many followers each author had at each moment: author_id, msg_ts, n_followers.

    Starts and ends of intervals are summed up to the moment, so no follower is paired with a moment.
    """
    tick = F.expr("INTERVAL 1 MICROSECOND")
    begun = intervals.select("author_id", F.col("since").alias("at"), F.lit(1).alias("n_followers"))
    ended = intervals.where("until IS NOT NULL").select("author_id", F.col("until").alias("at"), F.lit(-1).alias("n_followers"))
    asked = moments.select("author_id", (F.col("msg_ts") + tick).alias("at")).distinct()
    counts = counts_before(asked, begun.unionByName(ended), ["author_id"], ["n_followers"])
    return counts.select("author_id", (F.col("at") - tick).alias("msg_ts"), "n_followers")


def deliver_to_followers(messages: DataFrame, changes: DataFrame, cap: int = DEFAULT_CONFIG.celebrity_cap) -> DataFrame:
    """Deliver each message to whoever followed its author at ``msg_ts``; to nobody from ``cap`` followers on.

    Where messages have their place in the log, deliveries keep it.
    """
    places = [c for c in ("msg_partition", "msg_offset") if c in messages.columns]
    intervals = follow_intervals(changes)
    sent = messages.select("post_id", F.col("user_id").alias("author_id"), "msg_ts", *places)
    sent = sent.join(followers_at(sent, intervals).where(F.col("n_followers").between(1, cap - 1)), ["author_id", "msg_ts"])
    live = (F.col("since") <= F.col("msg_ts")) & (F.col("until").isNull() | (F.col("msg_ts") < F.col("until")))
    return join_hot_keys(sent, intervals, "author_id", "post_id").where(live).select(
        "viewer_id", "post_id", "author_id", F.col("msg_ts").alias("delivered_at"), *places)
