"""The job that keeps the online feature views current between full refreshes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from feedloom.config import DEFAULT_AS_OF
from feedloom.operators import feature_changes as fc
from feedloom.operators import ingest as ig
from feedloom.plans.features import VIEW_SCHEMAS, views
from feedloom.plans.ingest import FOLLOW_CALLS, LIKE_CALLS
from feedloom.session import new_work_dir
from feedloom.sources.online_views import OnlineView
from feedloom.sources.tables import Tables


def online_views(store: str) -> dict[str, OnlineView]:
    return {name: OnlineView(f"{store}/{name}", schema, keys) for name, (schema, keys) in VIEW_SCHEMAS.items()}


def refresh_changed_features(t: Tables, store: str, batch: int, as_of: datetime) -> DataFrame:
    """Bring the views under ``store`` from ``batch - 1`` to ``batch`` by the calls in ``t.action_requests``.

    The other tables are those from before the calls. Returns one row per value that changed. A batch that
    failed can be run again: it starts from the views of the batch before and replaces its own files.
    """
    spark, calls = t.spark, f"{store}/calls/batch={batch:010d}"
    applied = ig.apply_follows(t.follows, t.users, t.action_requests)
    fc.edge_changes(t.follows, applied).write.mode("overwrite").parquet(f"{calls}/edges")
    ig.apply_likes(t.likes, t.posts, t.action_requests).where("status = 'ok'").write.mode("overwrite").parquet(f"{calls}/likes")
    edges, likes = spark.read.parquet(f"{calls}/edges"), spark.read.parquet(f"{calls}/likes")

    online = online_views(store)
    before = {name: view.read(spark, batch - 1) for name, view in online.items()}
    changed = {
        "user_stats": (fc.changed_users(before["user_stats"], edges), fc.USER_COUNTS),
        "post_stats": (fc.changed_posts(before["post_stats"], edges, likes), fc.POST_COUNTS),
        "user_author_affinity": (fc.changed_pairs(before["user_author_affinity"], likes, t.posts), fc.PAIR_VALUES),
    }
    report = None
    for name, (rows, values) in changed.items():
        rows.write.mode("overwrite").parquet(f"{calls}/{name}")
        rows = spark.read.parquet(f"{calls}/{name}")
        online[name].write(rows.drop("old").withColumn("event_timestamp", F.lit(as_of).cast("timestamp")), batch)
        part = fc.changed_values(rows, name, online[name].keys[0], values)
        report = part if report is None else report.unionByName(part)
    return report


def run_refresh_changed_features(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF, store: str | None = None,
                                 batch: int = 1) -> DataFrame:
    """Every feature value that the logged follows, unfollows and likes change; the online views take them over.

    A ``store`` without views is first filled from the tables.
    """
    store = store or new_work_dir(spark, "online-features")
    t = Tables(spark, root)
    online = online_views(store)
    for name, view in views(t, as_of).items():
        if online[name].is_empty(spark):
            online[name].write(view, 0)
    return refresh_changed_features(t, store, batch, as_of)


def _values(suffix: str) -> str:
    """Every value of the views over ``edges``, ``given`` and ``counters`` with this suffix."""
    return f"""fans{suffix} AS (SELECT followee_id AS user_id, count(*) AS n FROM edges{suffix} GROUP BY ALL),
pairs{suffix} AS (SELECT l.user_id, p.user_id AS author_id, count(*) AS n FROM given{suffix} l JOIN posts p USING (post_id) GROUP BY ALL),
values{suffix} AS (
  SELECT 'user_stats' AS view, user_id AS entity_id, '' AS author_id, 'follower_count' AS feature, coalesce(n, 0)::DOUBLE AS value
  FROM users LEFT JOIN fans{suffix} USING (user_id)
  UNION ALL SELECT 'user_stats', user_id, '', 'following_count',
    (SELECT count(*) FROM edges{suffix} e WHERE e.follower_id = users.user_id)::DOUBLE FROM users
  UNION ALL SELECT 'post_stats', post_id, '', 'like_count', like_count::DOUBLE FROM counters{suffix}
  UNION ALL SELECT 'post_stats', post_id, '', 'author_follower_count', coalesce(n, 0)::DOUBLE
  FROM posts LEFT JOIN fans{suffix} USING (user_id)
  UNION ALL SELECT 'user_author_affinity', user_id, author_id, 'interaction_count', n::DOUBLE FROM pairs{suffix}
  UNION ALL SELECT 'user_author_affinity', user_id, author_id, 'affinity_score',
    (n::DOUBLE / (SELECT max(n) FROM pairs{suffix})::DOUBLE)::FLOAT::DOUBLE FROM pairs{suffix}
)"""


REFRESH_CHANGED_FEATURES_SQL = f"""WITH follow_calls AS (WITH {FOLLOW_CALLS} SELECT * FROM states),
new_likes AS (WITH {LIKE_CALLS} SELECT user_id, post_id FROM decided WHERE status = 'ok'),
final AS (
  SELECT follower_id, followee_id, arg_max(effect, seq) AS live FROM follow_calls WHERE effect IS NOT NULL GROUP BY ALL
),
edges_old AS (SELECT DISTINCT follower_id, followee_id FROM follows),
edges_new AS (
  SELECT * FROM edges_old ANTI JOIN final USING (follower_id, followee_id)
  UNION ALL SELECT follower_id, followee_id FROM final WHERE live
),
given_old AS (SELECT user_id, post_id FROM likes),
given_new AS (SELECT * FROM given_old UNION ALL SELECT * FROM new_likes),
counters_old AS (SELECT post_id, like_count FROM posts),
counters_new AS (
  SELECT post_id, like_count + (SELECT count(*) FROM new_likes l WHERE l.post_id = posts.post_id) AS like_count FROM posts
),
{_values("_old")},
{_values("_new")}
SELECT view, entity_id, author_id, feature, coalesce(o.value, 0) AS old_value, n.value AS new_value
FROM values_new n LEFT JOIN values_old o USING (view, entity_id, author_id, feature) WHERE o.value IS DISTINCT FROM n.value"""
