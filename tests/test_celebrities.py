"""Celebrity paths with a cap low enough that the sample tables contain celebrities."""

import pytest
from pyspark.sql import functions as F

from feedloom.config import DEFAULT_AS_OF
from feedloom.operators import mailbox as mb
from feedloom.plans import delivery
from feedloom.sources.tables import Tables
from tests.helpers import assert_same, duck, odd_dir, scale_dir

CAP = 100


def _low_cap(sql: str) -> str:
    return sql.replace(">= 10000", f">= {CAP}")


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_celebrities_exist_and_match(spark, tables):
    root = odd_dir() if tables == "odd" else scale_dir(tables)
    t = Tables(spark, root)
    celebs = mb.celebrity_authors(t.follows, CAP)
    assert celebs.count() > 0
    assert_same(celebs, duck(root), _low_cap(delivery.CELEBRITY_AUTHORS_SQL))


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_fan_out_skips_celebrities(spark, tables):
    root = odd_dir() if tables == "odd" else scale_dir(tables)
    t = Tables(spark, root)
    assert_same(mb.fan_out(t.posts, t.follows, CAP), duck(root), _low_cap(delivery.FAN_OUT_DELIVERIES_SQL))


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_pull_celebrity_posts_low_cap(spark, tables):
    root = odd_dir() if tables == "odd" else scale_dir(tables)
    t = Tables(spark, root)
    got = mb.pull_celebrity_posts(t.posts, t.follows, DEFAULT_AS_OF, cap=CAP)
    assert got.count() > 0
    assert_same(got, duck(root), _low_cap(delivery.PULL_CELEBRITY_POSTS_SQL))


def test_repeated_follows_pull_each_post_once(spark):
    at = F.lit("2026-01-01").cast("timestamp").alias("created_at")
    posts = spark.range(30).select(F.format_string("p%d", "id").alias("post_id"), F.lit("a").alias("user_id"), at)
    follows = spark.range(40).select(F.format_string("u%d", F.col("id") % 20).alias("follower_id"), F.lit("a").alias("followee_id"), at)
    pulled = mb.pull_celebrity_posts(posts, follows, DEFAULT_AS_OF, cap=20, k=10)
    assert pulled.count() == pulled.select("viewer_id", "post_id").distinct().count() == 200
    plan = pulled._jdf.queryExecution().optimizedPlan().toString().split("\n")
    assert "Join" in plan[0] + plan[1], "the pulled rows must not be sent on to remove copies"
