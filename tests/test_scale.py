"""Hot keys spread over tasks, bounded pages, and settings that a cluster needs."""

from datetime import datetime, timezone
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from feedloom import session
from feedloom.operators import mailbox
from feedloom.operators.ingest import follower_pages
from feedloom.sources import schemas
from feedloom.sources.sinks import read_snapshots


def test_one_dominant_author_is_delivered_by_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(mailbox, "DELIVERIES_PER_TASK", 500)
    posts = spark.range(100).select(F.format_string("p%d", "id").alias("post_id"), F.lit("a").alias("user_id"),
                                    F.lit("2026-01-02").cast("timestamp").alias("created_at"))
    follows = spark.range(200).select(F.format_string("u%d", F.col("id") % 190).alias("follower_id"), F.lit("a").alias("followee_id"),
                                      F.lit("2026-01-01").cast("timestamp").alias("created_at"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = mailbox.fan_out(posts, follows)
        tasks = out.groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sum(row[1] for row in tasks) == 100 * 190 == out.distinct().count()
    assert len(tasks) >= 4


def test_follower_pages_by_hand(spark):
    users = spark.createDataFrame([("a",), ("b",)], "user_id string")
    follows = spark.createDataFrame([(x, "a") for x in "edcbae"], "follower_id string, followee_id string")
    rows = sorted(map(tuple, follower_pages(users, follows, 2).collect()))
    assert rows == [("a", 1, ["a", "b"], 5), ("a", 2, ["c", "d"], 5), ("a", 3, ["e"], 5), ("b", 1, [], 0)]


def test_cluster_needs_a_shared_checkpoint_folder():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="spark://host:7077")
    cluster = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default=None: default))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.checkpoint_root(cluster)


def test_snapshots_outside_the_window_are_not_read(spark, tmp_path):
    for day in ("20260101T000000", "20260201T000000"):
        stamp = F.to_timestamp(F.lit(day), "yyyyMMdd'T'HHmmss")
        row = spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.USER_STATS.fields if f.name != "event_timestamp"],
                                    stamp.alias("event_timestamp"))
        row.write.parquet(f"{tmp_path}/view/snapshot_id={day}")
    start = datetime(2026, 1, 15, tzinfo=timezone.utc)
    rows = read_snapshots(spark, f"{tmp_path}/view", schemas.USER_STATS, start, datetime(2026, 3, 1, tzinfo=timezone.utc))
    assert rows.count() == 1
    assert len(rows.inputFiles()) >= 1
    assert "PartitionFilters: [isnotnull(snapshot_id" in rows._jdf.queryExecution().toString()


def test_deliveries_keep_each_follower_together(spark):
    at = lambda day: F.lit(day).cast("timestamp").alias("created_at")
    posts = spark.range(50).select(F.format_string("p%d", "id").alias("post_id"), F.lit("a").alias("user_id"), at("2026-01-02"))
    follows = spark.range(40).select(F.format_string("u%d", "id").alias("follower_id"), F.lit("a").alias("followee_id"), at("2026-01-01"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        viewers = [row.viewer_id for row in mailbox.fan_out(posts, follows).collect()]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(viewers) == 2000
    assert sum(a != b for a, b in zip(viewers, viewers[1:])) == 39
