"""Mailboxes are found from counts, so that only the deliveries they keep are sent to their viewers."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from feedloom.config import DEFAULT_CONFIG
from feedloom.operators import mailbox as mb
from feedloom.plans.delivery import deliveries_as_of, mailbox_deliveries

AS_OF = datetime(2026, 3, 1, tzinfo=timezone.utc)


class MadeUpTables:
    """Made up for the test: one author posts hourly for 100 days, another stopped ten days ago."""

    def __init__(self, spark):
        posts = [(f"p{h:04d}", "busy", AS_OF - timedelta(hours=h)) for h in range(2400)]
        posts += [(f"q{h:04d}", "gone", AS_OF - timedelta(days=10, hours=h)) for h in range(50)]
        edges = [(f"u{i}", "busy", AS_OF - timedelta(days=200)) for i in range(20)]
        edges += [("late", "busy", AS_OF - timedelta(hours=7)), ("idle", "gone", AS_OF - timedelta(days=200)), ("undated", "busy", None)]
        self.posts = spark.createDataFrame(posts, "post_id string, user_id string, created_at timestamp")
        self.follows = spark.createDataFrame(edges, "follower_id string, followee_id string, created_at timestamp")


def test_only_deliveries_near_the_newest_are_made(spark):
    t = MadeUpTables(spark)
    size = 100
    every, few = deliveries_as_of(t, AS_OF), mailbox_deliveries(t, AS_OF, size=size)
    boxes = mb.mailboxes(few, AS_OF, size=size, unique=True, live=True)
    expected = mb.mailboxes(every, AS_OF, size=size, unique=True)
    assert sorted(boxes.collect()) == sorted(expected.collect())
    per_viewer = {row.viewer_id: row["count"] for row in few.groupBy("viewer_id").count().collect()}
    assert set(per_viewer) == {*(f"u{i}" for i in range(20)), "late"}
    assert max(per_viewer.values()) <= size + 24 and per_viewer["late"] == 8


def test_trimmed_mailboxes_keep_idle_viewers(spark):
    few = mailbox_deliveries(MadeUpTables(spark), AS_OF, DEFAULT_CONFIG, size=40, expires=False)
    assert mb.mailbox_trim(few, 40, unique=True).where(F.col("viewer_id") == "idle").count() == 40


def test_expiry_leaves_whole_live_runs(spark):
    t = MadeUpTables(spark)
    counts = {row.viewer_id: row["count"] for row in mb.mailbox_expiry(t.posts, t.follows, AS_OF).groupBy("viewer_id").count().collect()}
    assert counts == {**{f"u{i}": 2400 for i in range(20)}, "late": 8}


def sent_rows(df):
    """Rows that all shuffles of a computed plan have written."""
    df.collect()
    found, nodes = 0, [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        else:
            if node.nodeName() == "Exchange":
                found += node.metrics().apply("shuffleRecordsWritten").value()
            nodes += [node.children().apply(i) for i in range(node.children().size())]
    return found


def test_entries_are_made_without_sending_them(spark):
    t = MadeUpTables(spark)
    boxes = mailbox_deliveries(t, AS_OF, size=500)
    assert boxes.count() == 20 * 500 + 8
    assert sent_rows(mailbox_deliveries(t, AS_OF, size=500)) < 5000


def test_mailboxes_keep_ties_gaps_and_late_follows(spark):
    """Made up for the test: many posts at the same moments, by authors with gaps of more than a day."""
    hours = [h for h in range(0, 400) if h % 90 < 60]
    posts = spark.createDataFrame([(f"p{(h * 7 + a * 13) % 997:03d}-{a}-{h}", f"a{a}", AS_OF - timedelta(hours=h // 2 * (a + 1)))
                                   for h in hours for a in range(4)], "post_id string, user_id string, created_at timestamp")
    follows = spark.createDataFrame([(f"u{v}", f"a{a}", AS_OF - timedelta(hours=60 * v + 11 * a)) for v in range(12) for a in range(4) if (v + a) % 3]
                                    + [("u1", "a0", AS_OF)], "follower_id string, followee_id string, created_at timestamp")
    every = mb.fan_out(posts, follows)
    for size in (7, 90, 5000):
        assert sorted(mb.newest_live_entries(posts, follows, AS_OF, size).collect()) == sorted(mb.mailboxes(every, AS_OF, size=size).collect())
        trimmed = mb.newest_live_entries(posts, follows, AS_OF, size, ttl=None)
        assert sorted(trimmed.collect()) == sorted(mb.mailbox_trim(every, size).collect())
    runs = mb.live_runs(every, AS_OF).select("viewer_id", "run_start")
    live = every.join(runs, "viewer_id").where("delivered_at >= run_start").select(*every.columns)
    assert sorted(mb.mailbox_expiry(posts, follows, AS_OF).collect()) == sorted(live.collect())
