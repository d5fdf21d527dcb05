"""Feature views updated from changes equal views counted anew."""

import pytest

from feedloom.config import DEFAULT_AS_OF
from feedloom.operators import ingest as ig
from feedloom.plans import feature_changes as job
from feedloom.plans.features import views
from feedloom.session import new_work_dir
from feedloom.sources.tables import Tables
from tests.helpers import assert_same, duck, odd_dir, rows_of_spark, scale_dir


def tables_after_calls(spark, root: str) -> str:
    """A copy of the tables with the logged calls applied."""
    t, out = Tables(spark, root), new_work_dir(spark, "test-after-calls")
    likes = ig.apply_likes(t.likes, t.posts, t.action_requests)
    added = likes.where("status = 'ok'").selectExpr("user_id", "post_id", "requested_at AS created_at")
    after = {
        "follows": ig.follows_after(t.follows, ig.apply_follows(t.follows, t.users, t.action_requests)),
        "likes": t.likes.unionByName(added),
        "posts": ig.raise_like_counts(t.posts, likes).selectExpr("* EXCEPT (like_count)", "int(like_count) AS like_count"),
    }
    same = {name: t.read(name) for name in ("users", "action_requests", "interest_vectors", "post_vectors")}
    for name, rows in (after | same).items():
        rows.write.parquet(f"{out}/{name}.parquet")
    return out


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_updated_views_equal_a_full_refresh(spark, tables):
    root = odd_dir() if tables == "odd" else scale_dir(tables)
    store = new_work_dir(spark, "test-online")
    changes = job.run_refresh_changed_features(spark, root, store=store)
    assert_same(changes, duck(root), job.REFRESH_CHANGED_FEATURES_SQL)

    after = tables_after_calls(spark, root)
    anew = views(Tables(spark, after), DEFAULT_AS_OF)
    for name, view in job.online_views(store).items():
        columns = view.schema.fieldNames()
        assert sorted(map(repr, rows_of_spark(view.read(spark).select(*columns)))) == sorted(map(repr, rows_of_spark(anew[name].select(*columns))))
        changed = spark.read.parquet(view.log.path("new", 1))
        assert changed.count() == changes.where(changes["view"] == name).select("entity_id", "author_id").distinct().count()

    # The same calls change nothing any more; a batch that is run again gives what it gave.
    assert job.run_refresh_changed_features(spark, after, store=store, batch=2).count() == 0
    assert_same(job.run_refresh_changed_features(spark, root, store=store, batch=1), duck(root), job.REFRESH_CHANGED_FEATURES_SQL)
