"""Feed jobs on the followed-authors path: seen posts, scoring, shortlist, author cap, page,
hydration, the nested response, impressions of served pages and paging by feedback."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from feedloom.config import DEFAULT_AS_OF, DEFAULT_CONFIG, FeedConfig
from feedloom.operators import mailbox as mb
from feedloom.operators import ranking as rk
from feedloom.operators import retrieval as rt
from feedloom.plans.delivery import mailbox_deliveries
from feedloom.plans.sql_parts import (
    AS_OF_MS, CELEBS, DELIVERIES, FOLLOWED_PAGE, MAILBOXES, RUNS, SEEN, VIEWERS, followed_page, with_ctes,
)
from feedloom.session import new_work_dir
from feedloom.sources import schemas
from feedloom.sources.sinks import read_messages, write_messages
from feedloom.sources.tables import Tables

PAGE_COLUMNS = ["viewer_id", "position", "post_id", "author_id", "rank_score"]


def feed_viewers(t: Tables) -> DataFrame:
    """Distinct viewers who asked for a feed and exist as users; unknown viewers get no feed."""
    asked = t.feed_requests.select(F.col("user_id").alias("viewer_id")).distinct()
    return asked.join(t.users.select(F.col("user_id").alias("viewer_id")), "viewer_id", "left_semi")


@dataclass
class FollowedFeed:
    """The stages of one followed-authors feed build, kept for counts and reuse."""

    viewers: DataFrame
    social: DataFrame
    unseen: DataFrame
    page: DataFrame


def followed_candidates(t: Tables, as_of: datetime, cfg: FeedConfig, viewers: DataFrame) -> DataFrame:
    """The newest mailbox entries per viewer as social candidates, with what their posts are scored by."""
    # Ranks 1..k of the newest ``mailbox_size`` equal ranks 1..k of the whole live mailbox.
    size = min(cfg.mailbox_size, cfg.per_source_limit)
    box = mailbox_deliveries(t, as_of, cfg, viewers, size, carry=("like_count",)).withColumnRenamed("delivered_at", "created_at")
    return mb.social_candidates(box, size, carry=("author_id", "created_at", "like_count"))


def build_followed_feed(t: Tables, as_of: datetime, cfg: FeedConfig = DEFAULT_CONFIG,
                        impressions: DataFrame | None = None, social: DataFrame | None = None) -> FollowedFeed:
    """Mailbox candidates minus seen posts, scored by the heuristic and cut into pages.

    ``social`` are the candidates of an earlier build for the same time, which impressions don't change.
    """
    viewers = feed_viewers(t)
    social = followed_candidates(t, as_of, cfg, viewers) if social is None else social
    seen = rt.seen_posts(t.impressions if impressions is None else impressions, as_of, cfg.lookback)
    unseen = rt.filter_seen(social, seen)
    scored = rk.score_heuristic(unseen, as_of, bounded_per_viewer=True)
    shortlist = rk.rank_shortlist(scored, cfg.shortlist_size, order_col="source_rank")
    page = rk.author_diversity(shortlist, cfg.max_per_author, cfg.page_size)
    return FollowedFeed(viewers, social, unseen, page.select(*PAGE_COLUMNS))


def run_followed_unseen_feed(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Which 20 unseen posts from followed authors each viewer should see now."""
    return build_followed_feed(Tables(spark, root), as_of).page


def run_seen_posts(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Posts each viewer was shown within the last 24 hours."""
    return rt.seen_posts(Tables(spark, root).impressions, as_of)


def impression_candidates(t: Tables) -> DataFrame:
    """Distinct (viewer, post) pairs of the impression log, ids as stored."""
    return t.impressions.select(F.col("user_id").alias("viewer_id"), "post_id").distinct()


def _heuristic_on_impressions(t: Tables, as_of: datetime) -> DataFrame:
    posts = t.posts.select("post_id", "created_at", "like_count")
    cands = impression_candidates(t).join(posts, "post_id")
    return rk.score_heuristic(cands, as_of, bounded_per_viewer=False)


def run_score_heuristic(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Fallback score of every served (viewer, post) whose post exists."""
    return _heuristic_on_impressions(Tables(spark, root), as_of).select("viewer_id", "post_id", "rank_score")


def _shortlist_on_impressions(t: Tables, as_of: datetime, cfg: FeedConfig = DEFAULT_CONFIG) -> DataFrame:
    """Shortlist of served candidates, ``merge_pos`` being the rank by creation time (newest first).

    A viewer's served posts are unbounded (one viewer may hold a large share of all
    impressions), so positions are computed without gathering a viewer in one task, and the
    shortlist cut keeps at most 60 rows per viewer in each task before its shuffle.
    """
    scored = _heuristic_on_impressions(t, as_of)
    with_pos = rk.positions_within(scored, "viewer_id", [F.col("created_at").desc(), F.col("post_id")], "merge_pos")
    return rk.top_n_within(with_pos, "viewer_id", [F.coalesce(F.col("rank_score"), F.lit(0.0)).desc(),
                                                   F.col("merge_pos")], cfg.shortlist_size, "shortlist_rank")


def run_rank_shortlist(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The 60 best-scored candidates per viewer, in a stable order."""
    s = _shortlist_on_impressions(Tables(spark, root), as_of)
    return s.select("viewer_id", "post_id", "rank_score", F.col("merge_pos").cast("int"),
                    F.col("shortlist_rank").cast("int"))


def run_diversify_page(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """At most two posts per author from the shortlist, cut to a page of 20."""
    t = Tables(spark, root)
    page = rk.diversify_page(_shortlist_on_impressions(t, as_of), t.posts)
    return page.select("viewer_id", F.col("position").cast("int"), "post_id", "author_id", "rank_score")


HYDRATED_COLUMNS = ["post_id", "author_id", "username", "display_name", "content", "media_key", "media_type",
                    "like_count", "created_at"]


def run_hydrate_posts(spark: SparkSession, root: str) -> DataFrame:
    """Displayable posts with author names for every served post id that still exists."""
    t = Tables(spark, root)
    ids = t.impressions.select("post_id").distinct()
    return rk.hydrate(ids, t.posts, t.users).select(*HYDRATED_COLUMNS)


def run_feed_viewer_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Profile of every viewer who asked for a feed; unknown viewers are flagged."""
    t = Tables(spark, root)
    asked = t.feed_requests.groupBy(F.col("user_id").alias("viewer_id")).agg(F.count(F.lit(1)).alias("requests"))
    u = t.users.select(F.col("user_id").alias("viewer_id"), "username", "display_name", "created_at",
                       F.lit(True).alias("_known"))
    joined = asked.join(u, "viewer_id", "left")
    return joined.select("viewer_id", F.coalesce("_known", F.lit(False)).alias("known"), "username", "display_name",
                         "created_at", "requests")


RESPONSE_POST_FIELDS = ["post_id", "author_id", "username", "display_name", "content", "media_key", "media_type",
                        "like_count", "created_at", "rank_score", "source"]


def feed_response(viewers: DataFrame, page: DataFrame, posts: DataFrame, users: DataFrame, counts: DataFrame) -> DataFrame:
    """One nested record per viewer: hydrated posts in position order plus candidate counts.

    A page holds at most ``page_size`` rows, so each array is bounded. A viewer with an empty
    page gets an empty array, not null.
    """
    hydrated = rk.hydrate(page, posts, users)
    if "source" not in hydrated.columns:
        hydrated = hydrated.withColumn("source", F.lit("social"))
    item = F.struct(F.col("position"), F.struct(*RESPONSE_POST_FIELDS).alias("p"))
    nested = hydrated.groupBy("viewer_id").agg(F.sort_array(F.collect_list(item)).alias("_items"))
    nested = nested.select("viewer_id", F.transform("_items", lambda x: x["p"]).alias("posts"))
    empty = F.array().cast(nested.schema["posts"].dataType)
    out = viewers.join(nested, "viewer_id", "left").join(counts, "viewer_id", "left")
    return out.select(
        "viewer_id",
        F.coalesce("posts", empty).alias("posts"),
        F.coalesce("candidates_social", F.lit(0)).cast("long").alias("candidates_social"),
        F.coalesce("candidates_discovery", F.lit(0)).cast("long").alias("candidates_discovery"),
        F.coalesce("candidates_after_filter", F.lit(0)).cast("long").alias("candidates_after_filter"),
    )


def run_feed_response(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """Nested feed response per viewer of the followed-authors feed."""
    t = Tables(spark, root)
    f = build_followed_feed(t, as_of)
    social = f.social.groupBy("viewer_id").agg(F.count(F.lit(1)).alias("candidates_social"))
    unseen = f.unseen.groupBy("viewer_id").agg(F.count(F.lit(1)).alias("candidates_after_filter"))
    counts = social.join(unseen, "viewer_id", "full").withColumn("candidates_discovery", F.lit(0))
    return feed_response(f.viewers, f.page, t.posts, t.users, counts)


def impression_events(served: DataFrame, as_of: datetime) -> DataFrame:
    """One impression per served post; every post of one page shares one millisecond timestamp."""
    ms = int(as_of.timestamp() * 1000)
    return served.select(F.col("viewer_id").alias("user_id"), "post_id", F.lit(ms).cast("long").alias("timestamp"))


def run_record_impressions(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF,
                           sink: str | None = None) -> DataFrame:
    """Served pages turned into impression messages, appended to a message sink and read back."""
    t = Tables(spark, root)
    events = impression_events(build_followed_feed(t, as_of).page, as_of)
    sink = sink or new_work_dir(spark, "impression-messages")
    write_messages(events, sink)
    return read_messages(spark, sink, schemas.IMPRESSIONS)


def run_next_feed_page(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, rounds: int = 2,
                       work: str | None = None) -> DataFrame:
    """Pages 1..rounds: posts served on one page become impressions and leave the next page.

    The served rows of each round are appended to an impression table in the shared work
    folder, which cuts the lineage before the next round reads it. Mailboxes are the same in all rounds, so
    their candidates are stored once.
    """
    t = Tables(spark, root)
    work = work or new_work_dir(spark, "paging")
    served_path = f"{work}/served_impressions"
    followed_candidates(t, as_of, DEFAULT_CONFIG, feed_viewers(t)).write.parquet(f"{work}/candidates")
    social = spark.read.parquet(f"{work}/candidates")
    impressions = t.impressions
    pages = []
    for r in range(1, rounds + 1):
        page = build_followed_feed(t, as_of, impressions=impressions, social=social).page
        written = f"{work}/page_{r:03d}"
        page.write.mode("errorifexists").parquet(written)
        page = spark.read.parquet(written)
        pages.append(page.withColumn("page", F.lit(r)))
        if r < rounds:
            impression_events(page, as_of).write.mode("append").parquet(served_path)
            impressions = t.impressions.unionByName(spark.read.schema(schemas.IMPRESSIONS).parquet(served_path))
    out = pages[0]
    for p in pages[1:]:
        out = out.unionByName(p)
    return out.select("viewer_id", F.col("page").cast("int"), F.col("position").cast("int"), "post_id", "author_id",
                      "rank_score")


_FEED_CTES = [CELEBS, DELIVERIES, RUNS, MAILBOXES, SEEN, VIEWERS, FOLLOWED_PAGE]

FOLLOWED_UNSEEN_FEED_SQL = with_ctes(*_FEED_CTES) + "SELECT viewer_id, position, post_id, author_id, rank_score FROM page"

SEEN_POSTS_SQL = with_ctes(SEEN) + "SELECT viewer_id, post_id FROM seen"

_IMPRESSION_SCORES = """cand AS (
  SELECT DISTINCT i.user_id AS viewer_id, i.post_id, p.created_at, p.like_count
  FROM impressions i JOIN posts p ON p.post_id = i.post_id
),
cand_max AS (SELECT *, max(like_count) OVER (PARTITION BY viewer_id) AS m FROM cand),
scored AS (
  SELECT viewer_id, post_id, created_at,
    floor((0.5 * exp(-((epoch_us(TIMESTAMPTZ '2026-03-01 00:00:00+00') - epoch_us(created_at)) / 3600000000.0) / 48.0)
           + 0.5 * (CAST(like_count AS DOUBLE) / CAST(CASE WHEN m > 0 THEN m ELSE 1 END AS DOUBLE))) * 10000.0 + 0.5) / 10000.0 AS rank_score
  FROM cand_max
),
positioned AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY viewer_id ORDER BY created_at DESC, post_id) AS INTEGER) AS merge_pos FROM scored
),
shortlist AS (
  SELECT * FROM (
    SELECT viewer_id, post_id, rank_score, merge_pos,
      CAST(row_number() OVER (PARTITION BY viewer_id ORDER BY rank_score DESC, merge_pos) AS INTEGER) AS shortlist_rank
    FROM positioned) WHERE shortlist_rank <= 60
)"""

SCORE_HEURISTIC_SQL = with_ctes(_IMPRESSION_SCORES) + "SELECT viewer_id, post_id, rank_score FROM scored"

RANK_SHORTLIST_SQL = with_ctes(_IMPRESSION_SCORES) + "SELECT viewer_id, post_id, rank_score, merge_pos, shortlist_rank FROM shortlist"

DIVERSIFY_PAGE_SQL = with_ctes(_IMPRESSION_SCORES) + """, authored AS (
  SELECT s.*, p.user_id AS author_id FROM shortlist s JOIN posts p ON p.post_id = s.post_id
),
capped AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY viewer_id, author_id ORDER BY shortlist_rank) AS a FROM authored)
  WHERE a <= 2
)
SELECT * FROM (
  SELECT viewer_id, CAST(row_number() OVER (PARTITION BY viewer_id ORDER BY shortlist_rank) AS INTEGER) AS position,
    post_id, author_id, rank_score FROM capped) WHERE position <= 20"""

HYDRATE_POSTS_SQL = """SELECT p.post_id, p.user_id AS author_id, u.username, u.display_name, p.content, p.media_key,
  p.media_type, p.like_count, p.created_at
FROM posts p LEFT JOIN users u ON u.user_id = p.user_id
WHERE p.post_id IN (SELECT post_id FROM impressions)"""

FEED_VIEWER_PROFILES_SQL = """SELECT r.user_id AS viewer_id, u.user_id IS NOT NULL AS known, u.username, u.display_name,
  u.created_at, r.requests
FROM (SELECT user_id, count(*) AS requests FROM feed_requests GROUP BY user_id) r
LEFT JOIN users u ON u.user_id = r.user_id"""

RECORD_IMPRESSIONS_SQL = with_ctes(*_FEED_CTES) + f"""SELECT viewer_id AS user_id, post_id, CAST({AS_OF_MS} AS BIGINT) AS "timestamp" FROM page"""

NEXT_FEED_PAGE_SQL = with_ctes(*_FEED_CTES, f"""seen_2 AS (
  SELECT viewer_id, post_id FROM seen UNION SELECT viewer_id, post_id FROM page
)""", followed_page("_2", "seen_2")) + """SELECT viewer_id, 1 AS page, position, post_id, author_id, rank_score FROM page
UNION ALL
SELECT viewer_id, 2 AS page, position, post_id, author_id, rank_score FROM page_2"""

FEED_RESPONSE_SQL = with_ctes(*_FEED_CTES) + """, items AS (
  SELECT g.viewer_id, list(struct_pack(post_id := g.post_id, author_id := p.user_id, username := u.username,
      display_name := u.display_name, content := p.content, media_key := p.media_key, media_type := p.media_type,
      like_count := p.like_count, created_at := p.created_at, rank_score := g.rank_score, source := 'social')
      ORDER BY g.position) AS posts
  FROM page g JOIN posts p ON p.post_id = g.post_id LEFT JOIN users u ON u.user_id = p.user_id
  GROUP BY g.viewer_id
),
n_social AS (SELECT viewer_id, count(*) AS n FROM social GROUP BY viewer_id),
n_unseen AS (SELECT viewer_id, count(*) AS n FROM unseen GROUP BY viewer_id)
SELECT v.viewer_id, coalesce(i.posts, []) AS posts, coalesce(s.n, 0) AS candidates_social,
  CAST(0 AS BIGINT) AS candidates_discovery, coalesce(x.n, 0) AS candidates_after_filter
FROM viewers v LEFT JOIN items i ON i.viewer_id = v.viewer_id LEFT JOIN n_social s ON s.viewer_id = v.viewer_id
LEFT JOIN n_unseen x ON x.viewer_id = v.viewer_id"""
