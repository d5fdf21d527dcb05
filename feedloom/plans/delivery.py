"""Delivery jobs: celebrities, fan-out, mailbox expiry and trim, social candidates, pull-on-read."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from feedloom.config import DEFAULT_AS_OF, DEFAULT_CONFIG, FeedConfig
from feedloom.operators import mailbox as mb
from feedloom.operators.suggestions import follow_suggestions
from feedloom.plans.sql_parts import CELEBS, DELIVERIES, MAILBOXES, RUNS, with_ctes
from feedloom.sources.tables import Tables


def deliveries_as_of(t: Tables, as_of: datetime, cfg: FeedConfig = DEFAULT_CONFIG, viewers: DataFrame | None = None) -> DataFrame:
    """Fan-out deliveries up to ``as_of``, optionally only to the given viewers.

    Celebrities are counted over the whole graph; restricting the follower edges to the viewers
    before the fan-out join keeps the join output proportional to the viewers asked for.
    """
    celebs = mb.celebrity_authors(t.follows, cfg.celebrity_cap)
    follows = t.follows
    if viewers is not None:
        follows = follows.join(viewers.select(F.col("viewer_id").alias("follower_id")), "follower_id", "left_semi")
    posts = t.posts.where(F.col("created_at") <= F.lit(as_of))
    return mb.fan_out(posts, follows, cfg.celebrity_cap, celebrities=celebs)


def mailbox_deliveries(t: Tables, as_of: datetime, cfg: FeedConfig = DEFAULT_CONFIG, viewers: DataFrame | None = None,
                       size: int | None = None, expires: bool = True, carry: tuple[str, ...] = ()) -> DataFrame:
    """The deliveries that lie in mailboxes of ``size`` entries at ``as_of``, with their ``mailbox_rank`` and post columns ``carry``."""
    return mb.newest_live_entries(t.posts, t.follows, as_of, cfg.mailbox_size if size is None else size,
                                  cfg.mailbox_ttl if expires else None, cfg.celebrity_cap, viewers=viewers, carry=carry)


def run_celebrity_authors(spark: SparkSession, root: str, cap: int = DEFAULT_CONFIG.celebrity_cap) -> DataFrame:
    """Authors with at least ``cap`` distinct followers, for whom fan-out is skipped."""
    return mb.celebrity_authors(Tables(spark, root).follows, cap)


def run_follow_suggestions(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The accounts each user might follow next: those most followed by the user's own followees."""
    t = Tables(spark, root)
    return follow_suggestions(t.users, t.follows, n)


def run_fan_out_deliveries(spark: SparkSession, root: str, cap: int = DEFAULT_CONFIG.celebrity_cap) -> DataFrame:
    """Every stored post delivered to each follower of its (non-celebrity) author at creation time."""
    t = Tables(spark, root)
    return mb.fan_out(t.posts, t.follows, cap)


def run_mailbox_expiry(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Deliveries of live mailboxes; a mailbox idle for over 24 hours disappears whole."""
    t = Tables(spark, root)
    return mb.mailbox_expiry(t.posts, t.follows, as_of).select("viewer_id", "post_id", "delivered_at")


def run_mailbox_trim(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The 500 newest entries per viewer, without expiry."""
    d = mailbox_deliveries(Tables(spark, root), as_of, size=DEFAULT_CONFIG.mailbox_size, expires=False)
    return d.select("viewer_id", "post_id", "delivered_at", "mailbox_rank")


def run_mailboxes(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Every viewer's mailbox at read time: expiry, then the newest 500."""
    return mailbox_deliveries(Tables(spark, root), as_of)


def run_social_candidates(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The newest 100 mailbox entries per viewer as social candidates."""
    cfg = DEFAULT_CONFIG
    # Ranks 1..k of the newest 500 equal ranks 1..k of the whole live mailbox.
    box = mailbox_deliveries(Tables(spark, root), as_of, size=min(cfg.mailbox_size, cfg.per_source_limit))
    return mb.social_candidates(box, cfg.per_source_limit)


def run_pull_celebrity_posts(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Followers of celebrities paired with each celebrity's 100 newest posts."""
    t = Tables(spark, root)
    return mb.pull_celebrity_posts(t.posts, t.follows, as_of)


CELEBRITY_AUTHORS_SQL = with_ctes(CELEBS) + "SELECT author_id, follower_count FROM celebs"

FAN_OUT_DELIVERIES_SQL = with_ctes(CELEBS, DELIVERIES) + "SELECT viewer_id, post_id, author_id, delivered_at FROM deliveries"

MAILBOX_EXPIRY_SQL = with_ctes(CELEBS, DELIVERIES, RUNS) + "SELECT viewer_id, post_id, delivered_at FROM live"

MAILBOX_TRIM_SQL = with_ctes(CELEBS, DELIVERIES) + """, latest AS (
  SELECT viewer_id, post_id, max(delivered_at) AS delivered_at FROM deliveries
  WHERE delivered_at <= TIMESTAMPTZ '2026-03-01 00:00:00+00' GROUP BY viewer_id, post_id
)
SELECT * FROM (
  SELECT viewer_id, post_id, delivered_at,
    CAST(row_number() OVER (PARTITION BY viewer_id ORDER BY delivered_at DESC, post_id DESC) AS INTEGER) AS mailbox_rank
  FROM latest) WHERE mailbox_rank <= 500"""

MAILBOXES_SQL = with_ctes(CELEBS, DELIVERIES, RUNS, MAILBOXES) + "SELECT viewer_id, post_id, author_id, delivered_at, mailbox_rank FROM mailboxes"

SOCIAL_CANDIDATES_SQL = with_ctes(CELEBS, DELIVERIES, RUNS, MAILBOXES) + """SELECT viewer_id, post_id, 'social' AS source,
  mailbox_rank AS source_rank FROM mailboxes WHERE mailbox_rank <= 100"""

PULL_CELEBRITY_POSTS_SQL = with_ctes(CELEBS) + """, newest AS (
  SELECT * FROM (
    SELECT p.post_id, p.user_id AS author_id, p.created_at,
      CAST(row_number() OVER (PARTITION BY p.user_id ORDER BY p.created_at DESC, p.post_id DESC) AS INTEGER) AS author_rank
    FROM posts p WHERE p.user_id IN (SELECT author_id FROM celebs) AND p.created_at <= TIMESTAMPTZ '2026-03-01 00:00:00+00')
  WHERE author_rank <= 100
)
SELECT DISTINCT f.follower_id AS viewer_id, n.post_id, n.author_id, n.created_at, n.author_rank
FROM newest n JOIN follows f ON f.followee_id = n.author_id"""

FOLLOW_SUGGESTIONS_SQL = """WITH edges AS (SELECT DISTINCT follower_id, followee_id FROM follows WHERE follower_id <> followee_id),
found AS (
  SELECT a.follower_id AS user_id, b.followee_id AS suggested_id, count(*) AS mutuals
  FROM edges a JOIN edges b ON b.follower_id = a.followee_id WHERE a.follower_id <> b.followee_id GROUP BY ALL
),
ranked AS (
  SELECT f.*, c.follower_count, CAST(row_number() OVER (PARTITION BY user_id ORDER BY mutuals DESC, follower_count DESC, suggested_id)
    AS INTEGER) AS suggestion_rank
  FROM found f JOIN (SELECT followee_id AS suggested_id, count(*) AS follower_count FROM edges GROUP BY ALL) c USING (suggested_id)
  WHERE user_id IN (SELECT user_id FROM users) AND suggested_id IN (SELECT user_id FROM users)
    AND NOT EXISTS (SELECT 1 FROM edges e WHERE e.follower_id = f.user_id AND e.followee_id = f.suggested_id)
)
SELECT user_id, suggested_id, mutuals, follower_count, suggestion_rank FROM ranked WHERE suggestion_rank <= 20"""
