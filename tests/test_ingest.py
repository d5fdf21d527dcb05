"""Ingest jobs whose generated ids are open: fixed columns equal the reference SQL, ids are unique."""

import pytest
from pyspark.sql import functions as F

from feedloom.plans import ingest
from tests.helpers import assert_same, duck, odd_dir, scale_dir

ROOTS = ["sf0.01", "odd"]


def _root(name):
    return odd_dir() if name == "odd" else scale_dir(name)


@pytest.mark.parametrize("tables", ROOTS)
def test_register_users_status(spark, tables):
    root = _root(tables)
    reg = ingest.run_register_users(spark, root).cache()
    assert_same(reg.select("seq", "username", "display_name", "status"), duck(root), ingest.REGISTER_USERS_STATUS_SQL)
    ok = reg.where("status = 'ok'")
    assert ok.where("user_id IS NULL").count() == 0
    assert reg.where("status <> 'ok' AND user_id IS NOT NULL").count() == 0
    assert ok.select("user_id").distinct().count() == ok.count()
    users = spark.read.parquet(f"{root}/users.parquet")
    assert ok.join(users, "user_id", "left_semi").count() == 0


@pytest.mark.parametrize("tables", ROOTS)
def test_registration_replay_turns_ok_into_taken(spark, tables):
    """Running again with the admitted users added turns every former 'ok' into 'taken'."""
    from feedloom.operators import ingest as ig
    from feedloom.sources.tables import Tables

    t = Tables(spark, _root(tables))
    first = ig.register_users(t.users, t.user_requests).cache()
    grown = t.users.unionByName(ig.admitted_users(first))
    second = ig.register_users(grown, t.user_requests)
    was_ok = first.where("status = 'ok'").select("seq")
    assert second.join(was_ok, "seq", "left_semi").where("status <> 'taken'").count() == 0


@pytest.mark.parametrize("tables", ROOTS)
def test_ingest_post_requests_fixed_columns(spark, tables):
    root = _root(tables)
    got = ingest.run_ingest_post_requests(spark, root).cache()
    assert_same(got.select("seq", "status", "has_media", "content_length"), duck(root),
                ingest.INGEST_POST_REQUESTS_FIXED_SQL)
    ok = got.where("status = 'ok'")
    assert ok.select("post_id").distinct().count() == ok.count()
    assert got.where("status <> 'ok' AND post_id IS NOT NULL").count() == 0


@pytest.mark.parametrize("tables", ROOTS)
def test_ingest_media_fixed_columns(spark, tables):
    root = _root(tables)
    got = ingest.run_ingest_media(spark, root).cache()
    assert_same(got.select("seq", "media_type", "content_type", "n_bytes"), duck(root), ingest.INGEST_MEDIA_FIXED_SQL)
    assert got.select("media_key").distinct().count() == got.count()
    bad = got.where(~(((F.col("media_type") == "image") & F.col("media_key").rlike(r"^image/[0-9a-f-]{36}\.jpg$"))
                      | ((F.col("media_type") == "video") & F.col("media_key").rlike(r"^video/[0-9a-f-]{36}\.mp4$"))))
    assert bad.count() == 0
    assert got.where(F.octet_length("data") != F.col("n_bytes")).count() == 0
