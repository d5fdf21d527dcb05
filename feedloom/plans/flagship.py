"""The flagship feed: ranked, diversified and hydrated pages of 20 posts for every viewer at once.

Stages, all in one lazy plan per build:

1. viewers: users who asked for a feed;
2. social candidates: the newest 100 posts of each viewer's live mailbox and, with
   ``pull_celebrities``, of the celebrities it follows, whose posts are not delivered to mailboxes;
3. discovery candidates: the 100 posts most similar to the viewer's interest vector, own posts
   excluded, by approximate search over a stored ``index``, or exactly with ``approximate=False``.
   The vector is the stored one if fresh, else a reproducible cold start; with
   ``cold_start=False`` it is the stored one whatever its age, and viewers without one get none;
4. ordered merge, removal of posts seen in the last 24 hours, first 150 in merge order;
5. features: the user, post and user-author feature views plus topic similarity
   (``feature_mode='store'``), or the live caches (``feature_mode='cache'``); ``engagement`` adds
   rates per user, and ``use_post_age=False`` leaves age to the features, where it may be unknown;
6. score: the click score (``scorer='pclick'``), the heuristic fallback (``'heuristic'``), or
   any callable that adds ``rank_score`` to the featured candidates (a learned model);
7. shortlist of 60 by rounded score, at most 2 posts per author, page of 20, hydration.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from feedloom.config import DEFAULT_AS_OF, DEFAULT_CONFIG, FeedConfig
from feedloom.functions.scalars import epoch_seconds
from feedloom.operators import embedding as em
from feedloom.operators import features as ft
from feedloom.operators import mailbox as mb
from feedloom.operators import metrics as mt
from feedloom.operators import ranking as rk
from feedloom.operators import retrieval as rt
from feedloom.operators.similarity import topic_similarity
from feedloom.plans.feed import feed_viewers
from feedloom.plans.delivery import mailbox_deliveries
from feedloom.plans.retrieval import discovery_candidates, social_for
from feedloom.session import checkpoint_root
from feedloom.sources.tables import Tables

FEED_COLUMNS = ["viewer_id", "position", "post_id", "author_id", "username", "display_name", "content", "media_key",
                "media_type", "like_count", "created_at", "rank_score", "source"]


def build_feed(t: Tables, as_of: datetime, cfg: FeedConfig = DEFAULT_CONFIG, feature_mode: str = "store",
               scorer="pclick", approximate: bool = True, index: str | None = None, impressions: DataFrame | None = None,
               restrict_features: bool = True, similarity_from_search: bool = True, use_post_age: bool = True,
               pull_celebrities: bool = True, cold_start: bool = True, engagement: DataFrame | None = None) -> DataFrame:
    """One page per viewer; see the module docstring for the stages and options."""
    if feature_mode not in ("store", "cache") or (not callable(scorer) and scorer not in ("pclick", "heuristic")):
        raise ValueError(f"unknown feature_mode {feature_mode!r} or scorer {scorer!r}")
    checkpoint_root(t.spark)
    viewers = feed_viewers(t)
    if cold_start:
        viewer_users = t.users.join(viewers.select(F.col("viewer_id").alias("user_id")), "user_id", "left_semi")
        interests = em.resolve_interest_vectors(viewer_users, t.interest_vectors, as_of, cfg.interest_ttl,
                                                cfg.cold_start_seed, cfg.dim)
    else:
        interests = t.interest_vectors.join(viewers.select(F.col("viewer_id").alias("user_id")), "user_id", "left_semi")
    interests = interests.checkpoint()  # read by the search and by the similarities of social candidates
    social = social_with_celebrities(t, as_of, cfg, viewers) if pull_celebrities else social_for(t, as_of, cfg, viewers)
    discovery = discovery_candidates(interests, t.post_vectors, cfg.per_source_limit, approximate, index)
    merged = rt.merge_candidates(social, discovery.withColumnRenamed("similarity", "search_similarity"),
                                 carry=("search_similarity",))
    seen = rt.seen_posts(t.impressions if impressions is None else impressions, as_of, cfg.lookback)
    # The candidate set feeds the feature joins and the scorer through several branches; it is
    # computed once and checkpointed to the shared folder (at most 150 rows per viewer).
    capped = rt.cap_candidates(merged, seen, cfg.max_candidates).checkpoint(eager=True)

    if feature_mode == "store":
        if restrict_features:
            user_view, post_view = feature_views_for(t, viewers, capped, as_of, engagement)
        else:
            followers = ft.follower_counts(t.follows)
            user_view = ft.user_stats(t.users, t.follows, t.posts, t.interest_vectors, as_of, engagement, followers)
            post_view = ft.post_stats(t.posts, t.follows, t.post_vectors, as_of, followers=followers)
        # The scorers use similarities, not vectors.
        featured = ft.join_ranking_features(capped, user_view, post_view).drop("interest_vector", "embedding")
        featured = ft.join_affinity(featured, ft.user_author_affinity(t.likes, t.posts, as_of))
        if similarity_from_search:
            featured = topic_similarity(featured, interests, t.post_vectors, known="search_similarity")
        else:
            featured = topic_similarity(featured.drop("search_similarity"), interests, t.post_vectors)
    else:
        featured = ft.join_cached_features(capped.drop("search_similarity"),
                                           ft.user_feature_cache(t.users, as_of, cfg.user_cache_ttl),
                                           ft.post_feature_cache(t.posts, t.likes, as_of, cfg.post_cache_ttl))
    if use_post_age:
        ages = t.posts.select("post_id", epoch_seconds("created_at").alias("created_at_ts"))
        featured = featured.drop("created_at_ts").join(ages, "post_id", "left")

    if callable(scorer):
        scored = scorer(featured)
    elif scorer == "pclick":
        scored = rk.score_pclick(featured, as_of)
    else:
        if feature_mode == "store":
            facts = t.posts.select("post_id", "created_at", F.col("like_count").alias("_likes"))
            scored = featured.drop("like_count").join(facts, "post_id", "left").withColumnRenamed("_likes", "like_count")
        else:
            created = F.timestamp_micros((F.col("created_at_ts") * F.lit(1_000_000.0)).cast("long"))
            scored = featured.withColumn("created_at", created)
        scored = rk.score_heuristic(scored, as_of, bounded_per_viewer=True)

    shortlist = rk.rank_shortlist(scored.select("viewer_id", "post_id", "source", "merge_pos", "rank_score"),
                                  cfg.shortlist_size, order_col="merge_pos")
    page = rk.diversify_page(shortlist, t.posts, cfg.max_per_author, cfg.page_size)
    hydrated = rk.hydrate(page.select("viewer_id", "position", "post_id", "rank_score", "source"), t.posts, t.users)
    return hydrated.select(*FEED_COLUMNS)


def social_with_celebrities(t: Tables, as_of: datetime, cfg: FeedConfig, viewers: DataFrame) -> DataFrame:
    """The newest posts per viewer from its mailbox and from the celebrities it follows, as one list.

    An author's posts are either pushed to mailboxes or pulled here, never both.
    """
    k = cfg.per_source_limit
    boxes = mailbox_deliveries(t, as_of, cfg, viewers, k)
    edges = t.follows.join(viewers.select(F.col("viewer_id").alias("follower_id")), "follower_id", "left_semi")
    pulled = mb.pull_celebrity_posts(t.posts, edges, as_of, k=k, celebrities=mb.celebrity_authors(t.follows, cfg.celebrity_cap))
    both = boxes.select("viewer_id", "post_id", "delivered_at").unionByName(
        pulled.select("viewer_id", "post_id", F.col("created_at").alias("delivered_at")))
    return mb.social_candidates(mb.newest_entries(both, k), k)


def feature_views_for(t: Tables, viewers: DataFrame, candidates: DataFrame, as_of: datetime,
                      engagement: DataFrame | None = None):
    """User and post feature views restricted to the viewers and candidate posts of one build.

    Each aggregate reads only the edges and posts it needs (semi-joined on viewer, author or
    post id first), so a build's feature cost follows its viewers and candidates, not the whole
    graph. The rows are those of the full views for the same keys.
    """
    ids = viewers.select(F.col("viewer_id").alias("user_id"))
    users = t.users.join(ids, "user_id", "left_semi")
    followers = ft.follower_counts(t.follows.join(ids.select(F.col("user_id").alias("followee_id")), "followee_id", "left_semi"))
    following = ft.following_counts(t.follows.join(ids.select(F.col("user_id").alias("follower_id")), "follower_id", "left_semi"))
    user_view = ft.user_stats(users, t.follows, t.posts.join(ids, "user_id", "left_semi"), t.interest_vectors, as_of,
                              engagement, followers, following)
    posts = t.posts.join(candidates.select("post_id").distinct(), "post_id", "left_semi")
    authors = posts.select(F.col("user_id").alias("followee_id")).distinct()
    author_followers = ft.follower_counts(t.follows.join(authors, "followee_id", "left_semi"))
    vectors = t.post_vectors.join(candidates.select("post_id").distinct(), "post_id", "left_semi")
    post_view = ft.post_stats(posts, t.follows, vectors, as_of, followers=author_followers)
    return user_view, post_view


def run_build_feed(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The flagship feed with feature views and the click score."""
    return build_feed(Tables(spark, root), as_of)


def run_build_feed_fallback(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """The feed on the fallback paths: cached features and the heuristic scorer."""
    return build_feed(Tables(spark, root), as_of, feature_mode="cache", scorer="heuristic")


def run_feed_with_celebrity_pull(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF,
                                 cfg: FeedConfig = DEFAULT_CONFIG) -> DataFrame:
    """The feed with celebrities' newest posts, real post age, measured engagement rates and media addresses."""
    t = Tables(spark, root)
    rates = mt.engagement_rates(t.impressions, t.posts, t.likes)
    rates = rates.select(F.col("author_id").alias("user_id"), F.col("rate").alias("avg_engagement_rate"))
    page = build_feed(t, as_of, cfg, cold_start=False, engagement=rates)
    media_url = F.concat(F.lit(cfg.media_base_url), "media_key").alias("media_url")
    return page.select("viewer_id", "position", "post_id", "author_id", "username", "display_name", "content", media_url,
                       "media_type", "like_count", "created_at", "source", "rank_score")
