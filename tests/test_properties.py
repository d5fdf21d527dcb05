"""Generated inputs, odd cases included, against brute-force models written in plain Python."""

from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from feedloom.functions.scalars import round4
from feedloom.operators.mailbox import mailboxes

AS_OF = datetime(2026, 3, 1, tzinfo=timezone.utc)
TTL = timedelta(hours=24)

# Made-up deliveries: offsets in whole minutes before the read time, so that gaps of exactly
# 24 hours, equal times and repeated posts all occur.
deliveries = st.lists(
    st.tuples(st.sampled_from(["v1", "v2", "v3"]), st.sampled_from([f"p{i}" for i in range(8)]),
              st.integers(min_value=-30, max_value=5 * 24 * 60).map(lambda m: m - m % 30)),
    min_size=0, max_size=40)


def brute_force(rows, size):
    out = {}
    for viewer in {r[0] for r in rows}:
        times = sorted(AS_OF - timedelta(minutes=m) for v, _, m in rows if v == viewer if m >= 0)
        if not times:
            continue
        start = times[0]
        for prev, cur in zip(times, times[1:]):
            if cur - prev > TTL:
                start = cur
        if AS_OF - times[-1] > TTL:
            continue
        latest = {}
        for v, p, m in rows:
            t = AS_OF - timedelta(minutes=m)
            if v == viewer and m >= 0 and t >= start:
                latest[p] = max(latest.get(p, t), t)
        ranked = sorted(latest.items(), key=lambda kv: (kv[1], kv[0]), reverse=True)[:size]
        for rank, (p, t) in enumerate(ranked, 1):
            out[(viewer, p)] = (t, rank)
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=deliveries, size=st.integers(min_value=1, max_value=5))
def test_mailboxes_match_brute_force(spark, rows, size):
    df = spark.createDataFrame(
        [(v, p, AS_OF - timedelta(minutes=m)) for v, p, m in rows],
        "viewer_id string, post_id string, delivered_at timestamp")
    got = {(r.viewer_id, r.post_id): (r.delivered_at.replace(tzinfo=timezone.utc), r.mailbox_rank)
           for r in mailboxes(df, AS_OF, TTL, size).collect()}
    assert got == brute_force(rows, size)


@settings(max_examples=1, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.integers(min_value=0, max_value=2_000_000), min_size=1, max_size=50))
def test_round4_is_half_up(spark, values):
    xs = [v / 200_000 for v in values] + [0.03125, 0.56245, 0.00005, 0.99995]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r.r for r in df.select(round4("x").alias("r")).collect()]
    for x, g in zip(xs, got):
        want = float(Decimal(repr(x * 10000 + 0.5)).to_integral_value(rounding="ROUND_FLOOR")) / 10000
        assert g == want
        assert abs(g - float(Decimal(repr(x)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP))) <= 1e-4 + 1e-12


# Made-up follow and unfollow calls over a tiny id space: self-follows, unknown users, repeated
# calls, and edges that exist before the log starts all occur.
calls = st.lists(st.tuples(st.sampled_from(["follow", "unfollow"]), st.sampled_from(["a", "b", "c", "zz"]),
                           st.sampled_from(["a", "b", "c", "zz"])), min_size=0, max_size=25)
initial = st.sets(st.tuples(st.sampled_from(["a", "b", "c"]), st.sampled_from(["a", "b", "c"])), max_size=4)


def replay(edges, log):
    """Apply calls one by one, as the write API does."""
    users = {"a", "b", "c"}
    live = {e: datetime(2026, 1, 1, tzinfo=timezone.utc) for e in edges}
    statuses = []
    for seq, (action, u, v) in enumerate(log):
        at = datetime(2026, 2, 1, tzinfo=timezone.utc) + timedelta(minutes=seq)
        if action == "unfollow":
            live.pop((u, v), None)
            statuses.append("ok")
        elif u == v:
            statuses.append("self_follow")
        elif u not in users or v not in users:
            statuses.append("unknown_user")
        elif (u, v) in live:
            statuses.append("duplicate")
        else:
            live[(u, v)] = at
            statuses.append("ok")
    return statuses, live


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(log=calls, edges=initial)
def test_follow_replay_matches_sequential_calls(spark, log, edges):
    from feedloom.operators.ingest import apply_follows, follows_after

    users = spark.createDataFrame([(u,) for u in "abc"], "user_id string")
    follows = spark.createDataFrame([(u, v, datetime(2026, 1, 1, tzinfo=timezone.utc)) for u, v in edges],
                                    "follower_id string, followee_id string, created_at timestamp")
    actions = spark.createDataFrame(
        [(seq, a, u, v, datetime(2026, 2, 1, tzinfo=timezone.utc) + timedelta(minutes=seq))
         for seq, (a, u, v) in enumerate(log)],
        "seq long, action string, user_id string, target_id string, requested_at timestamp")
    applied = apply_follows(follows, users, actions).cache()
    want_status, want_live = replay(edges, log)
    got_status = [r.status for r in applied.orderBy("seq").collect()]
    assert got_status == want_status
    got_live = {(r.follower_id, r.followee_id): r.created_at.replace(tzinfo=timezone.utc)
                for r in follows_after(follows, applied).collect()}
    assert got_live == want_live


likes_log = st.lists(st.tuples(st.sampled_from(["u1", "u2", "ghost"]), st.sampled_from(["p1", "p2", "missing"])),
                     min_size=0, max_size=20)
liked_before = st.sets(st.tuples(st.sampled_from(["u1", "u2"]), st.sampled_from(["p1", "p2"])), max_size=2)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(log=likes_log, before=liked_before)
def test_like_calls_match_sequential_calls(spark, log, before):
    """Made-up like calls: unknown posts, repeats and likers who are not users."""
    from feedloom.operators.ingest import apply_likes, raise_like_counts

    t0 = datetime(2026, 1, 1, tzinfo=timezone.utc)
    posts = spark.createDataFrame([("p1", 3), ("p2", 0)], "post_id string, like_count int")
    likes = spark.createDataFrame([(u, p, t0) for u, p in before], "user_id string, post_id string, created_at timestamp")
    actions = spark.createDataFrame([(i, "like", u, p, t0) for i, (u, p) in enumerate(log)],
                                    "seq long, action string, user_id string, target_id string, requested_at timestamp")
    applied = apply_likes(likes, posts, actions).cache()
    seen, want, gained = set(before), [], {"p1": 0, "p2": 0}
    for u, p in log:
        if p not in gained:
            want.append("unknown_post")
        elif (u, p) in seen:
            want.append("duplicate")
        else:
            seen.add((u, p))
            gained[p] += 1
            want.append("ok")
    assert [r.status for r in applied.orderBy("seq").collect()] == want
    counts = {r.post_id: r.like_count for r in raise_like_counts(posts, applied).collect()}
    assert counts == {"p1": 3 + gained["p1"], "p2": gained["p2"]}
