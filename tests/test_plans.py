"""Physical plans: filters and column pruning reach the scan, top-k cuts are partial per task,
and no Python runs in the scoring paths."""

from feedloom.plans import delivery, feed, features
from tests.helpers import scale_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_seen_posts_pushes_time_bound_and_prunes(spark):
    plan = _plan(feed.run_seen_posts(spark, scale_dir("sf0.01")))
    assert "GreaterThanOrEqual(timestamp,1772236800000)" in plan
    assert "ReadSchema: struct<user_id:string,post_id:string,timestamp:bigint>" in plan


def test_social_candidates_cut_per_task(spark):
    plan = _plan(delivery.run_social_candidates(spark, scale_dir("sf0.01")))
    assert "WindowGroupLimit" in plan


def test_scoring_stays_in_the_jvm(spark):
    root = scale_dir("sf0.01")
    for df in (features.run_score_pclick(spark, root), feed.run_followed_unseen_feed(spark, root),
               features.run_topic_similarity(spark, root)):
        plan = _plan(df)
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_posts_scan_reads_only_needed_columns(spark):
    import re

    plan = _plan(delivery.run_fan_out_deliveries(spark, scale_dir("sf0.01")))
    schemas = re.findall(r"ReadSchema: (struct<[^>]*>)", plan)
    assert schemas and not any("content" in s for s in schemas)
    assert "struct<post_id:string,user_id:string,created_at:timestamp>" in schemas


def test_mailboxes_are_found_once_for_all_pages(spark, sf0001, monkeypatch):
    found = []
    monkeypatch.setattr(feed, "mailbox_deliveries", lambda *args, **kw: found.append(1) or delivery.mailbox_deliveries(*args, **kw))
    pages = feed.run_next_feed_page(spark, sf0001, rounds=3)
    assert {row.page for row in pages.select("page").distinct().collect()} == {1, 2, 3}
    assert pages.count() == pages.select("viewer_id", "post_id").distinct().count()
    assert len(found) == 1
