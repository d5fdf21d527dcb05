"""Laws of the flagship feed in all feature and scorer modes."""

from datetime import timedelta

import pytest
from pyspark.sql import Window, functions as F

from feedloom.config import DEFAULT_AS_OF, DEFAULT_CONFIG
from feedloom.operators.mailbox import celebrity_authors
from feedloom.plans.flagship import FEED_COLUMNS, build_feed
from feedloom.sources import schemas
from feedloom.sources.tables import Tables
from tests.helpers import odd_dir, scale_dir

MODES = [("store", "pclick"), ("cache", "heuristic"), ("store", "heuristic"), ("cache", "pclick")]


@pytest.mark.parametrize("mode", MODES)
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_feed_laws(spark, tables, mode):
    root = odd_dir() if tables == "odd" else scale_dir(tables)
    t = Tables(spark, root)
    page = build_feed(t, DEFAULT_AS_OF, feature_mode=mode[0], scorer=mode[1]).cache()
    assert page.columns == FEED_COLUMNS
    assert page.count() > 0
    # At most 20 rows per viewer, positions 1..n without gaps.
    per = page.groupBy("viewer_id").agg(F.count(F.lit(1)).alias("n"), F.max("position").alias("m"),
                                        F.countDistinct("post_id").alias("d"))
    assert per.where("n > 20 OR m <> n OR d <> n").count() == 0
    # At most 2 per author.
    assert page.groupBy("viewer_id", "author_id").count().where("count > 2").count() == 0
    # Scores never increase along a page.
    w = Window.partitionBy("viewer_id").orderBy("position")
    assert page.withColumn("prev", F.lag("rank_score").over(w)).where("prev < rank_score").count() == 0
    # Nothing seen in the last 24 hours, nothing self-authored, only known viewers.
    cutoff = int(DEFAULT_AS_OF.timestamp() * 1000) - 86_400_000
    seen = t.impressions.where(F.col("timestamp") >= cutoff).select(F.col("user_id").alias("viewer_id"), "post_id")
    assert page.join(seen, ["viewer_id", "post_id"], "left_semi").count() == 0
    assert page.where("author_id = viewer_id").where("source = 'discovery'").count() == 0
    assert page.join(t.users.select(F.col("user_id").alias("viewer_id")), "viewer_id", "left_anti").count() == 0


def test_feed_unchanged_by_partitioning(spark):
    root = scale_dir("sf0.01")
    t = Tables(spark, root)
    a = build_feed(t, DEFAULT_AS_OF).select("viewer_id", "position", "post_id", "rank_score")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = build_feed(Tables(spark, root), DEFAULT_AS_OF).select("viewer_id", "position", "post_id", "rank_score")
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_restricted_feature_views_change_nothing(spark, tables):
    root = odd_dir() if tables == "odd" else scale_dir(tables)
    t = Tables(spark, root)
    a = build_feed(t, DEFAULT_AS_OF, restrict_features=True)
    b = build_feed(t, DEFAULT_AS_OF, restrict_features=False)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_similarities_from_search_equal_vector_joins(spark):
    t = Tables(spark, scale_dir("sf0.01"))
    a = build_feed(t, DEFAULT_AS_OF, similarity_from_search=True).select("viewer_id", "position", "post_id", "rank_score")
    b = build_feed(t, DEFAULT_AS_OF, similarity_from_search=False).select(
        "viewer_id", "position", F.col("post_id").alias("other_post"), F.col("rank_score").alias("other"))
    j = a.join(b, ["viewer_id", "position"], "full").cache()
    assert j.where("post_id IS NULL OR other IS NULL OR post_id <> other_post").count() == 0
    assert j.where(F.abs(F.col("rank_score") - F.col("other")) > 1e-4).count() == 0


def test_followers_see_celebrity_posts(spark):
    """With a low cap many authors are celebrities, whose posts only the pull can bring as social candidates."""
    t = Tables(spark, scale_dir("sf0.01"))
    cfg = DEFAULT_CONFIG.with_(celebrity_cap=20)
    famous = celebrity_authors(t.follows, 20).select("author_id")
    social = lambda pull: build_feed(t, DEFAULT_AS_OF, cfg, pull_celebrities=pull).where("source = 'social'").join(
        famous, "author_id", "left_semi")
    assert social(False).isEmpty()
    assert not social(True).isEmpty()


def test_newer_of_two_equal_posts_ranks_first(spark, tmp_path):
    """Made-up tables: one author, two posts that differ only in their age."""
    hours = lambda n: DEFAULT_AS_OF - timedelta(hours=n)
    rows = {
        "users": [("v", "v", "v", hours(99)), ("a", "a", "a", hours(99))],
        "follows": [("v", "a", hours(90))],
        "posts": [("new", "a", "x", None, None, 0, hours(1)), ("old", "a", "x", None, None, 0, hours(20))],
        "feed_requests": [(1, "v", hours(0), 0.1, 0.1, "store", "pclick")],
        "likes": [], "impressions": [], "post_vectors": [], "interest_vectors": [],
    }
    for name, made in rows.items():
        spark.createDataFrame(made, schemas.TABLES[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    t = Tables(spark, str(tmp_path))
    page = {r.post_id: r for r in build_feed(t, DEFAULT_AS_OF).collect()}
    assert (page["new"].position, page["old"].position) == (1, 2)
    assert page["new"].rank_score > page["old"].rank_score
    flat = {r.rank_score for r in build_feed(t, DEFAULT_AS_OF, use_post_age=False).collect()}
    assert len(flat) == 1
