"""Push-based delivery: celebrity detection, fan-out to follower mailboxes, expiry and trim.

A mailbox is kept as a long table ``(viewer_id, post_id, author_id, delivered_at)``.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window, functions as F

from feedloom.config import DEFAULT_CONFIG
from feedloom.functions.scalars import micros
from feedloom.session import checkpoint_root


# Each task of an author gets a copy of its edges, so tasks should not be small.
DELIVERIES_PER_TASK = 2_000_000

# Push times of an author that one row holds.
TIMES_PER_ROW = 1000


def celebrity_authors(follows: DataFrame, cap: int = DEFAULT_CONFIG.celebrity_cap) -> DataFrame:
    """Followees with at least ``cap`` distinct followers; fan-out skips their posts.

    Rows are counted first, which each task combines before the shuffle. Only the edges of followees with
    ``cap`` rows are then sent and told apart; there is at most one such followee for every ``cap`` edges.
    ``count_distinct`` is planned as a two-step aggregate (first on the edge, then on the
    followee), so a followee holding a large share of all edges is never gathered into one task.
    """
    many = follows.groupBy("followee_id").agg(F.count("*").alias("n")).where(F.col("n") >= F.lit(cap)).select("followee_id")
    return (
        follows.join(F.broadcast(many), "followee_id", "left_semi").groupBy(F.col("followee_id").alias("author_id"))
        .agg(F.count_distinct("follower_id").alias("follower_count"))
        .where(F.col("follower_count") >= F.lit(cap))
    )


def delivering_edges(follows: DataFrame, celebrities: DataFrame) -> DataFrame:
    """Each follow edge once, with its first time, without those of celebrities: ``(author_id, follower_id, followed_at)``.

    No author left has many followers, so an author's edges lie in one task and later joins on it need no shuffle.
    """
    parts = int(follows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        follows.select(F.col("followee_id").alias("author_id"), "follower_id", F.col("created_at").alias("followed_at"))
        .join(F.broadcast(celebrities.select("author_id")), "author_id", "left_anti").repartition(parts, "author_id")
        .groupBy("author_id", "follower_id").agg(F.min("followed_at").alias("followed_at"))
    )


def authored(posts: DataFrame, celebrities: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Posts as they are delivered, without those of celebrities: ``(post_id, author_id, delivered_at)``."""
    return posts.select("post_id", F.col("user_id").alias("author_id"), F.col("created_at").alias("delivered_at"), *carry).join(
        F.broadcast(celebrities.select("author_id")), "author_id", "left_anti")


def fan_out(posts: DataFrame, follows: DataFrame, cap: int = DEFAULT_CONFIG.celebrity_cap,
            celebrities: DataFrame | None = None) -> DataFrame:
    """One delivery per post and follower of its author, as of the post's creation.

    Celebrity authors deliver nothing; the follow must exist when the post is created (a later
    follow does not backfill). Both sides drop celebrity edges before the join, so the only
    keys left in the equi-join have fewer than ``cap`` followers each. An author with many posts and
    followers is spread over as many tasks as the deliveries need. Repeated follow rows deliver
    once.
    """
    celebs = celebrities if celebrities is not None else celebrity_authors(follows, cap)
    # Repeated follow rows are copies; they are removed on the edge table, which is far smaller
    # than the deliveries it produces.
    p, f = authored(posts, celebs), delivering_edges(follows, celebs)
    # Deliveries of an author are posts times followers. Where that exceeds a task's share, the posts
    # are dealt to several slices and each slice gets its own copy of the edges.
    slices = (
        p.groupBy("author_id").agg(F.count("*").alias("n_posts"))
        .join(f.groupBy("author_id").agg(F.count("*").alias("n_followers")), "author_id")
        .select("author_id", F.ceil(F.col("n_posts") * F.col("n_followers") / DELIVERIES_PER_TASK).cast("int").alias("slices"))
        .where("slices > 1")
    )
    n_slices = F.coalesce("slices", F.lit(1))
    p = p.join(slices, "author_id", "left").withColumn("slice", F.pmod(F.xxhash64("post_id"), n_slices).cast("int"))
    f = f.join(slices, "author_id", "left").withColumn("slice", F.explode(F.sequence(F.lit(0), n_slices - 1)))
    # The join multiplies rows, so partition counts sized from its inputs alone would be far too few. Each
    # follower meets all posts of an author in turn, so ids repeat row after row and take little room in files.
    parts = int(posts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        f.repartition(parts, "author_id", "slice").join(p, ["author_id", "slice"])
        .where(F.col("followed_at") <= F.col("delivered_at"))
        .select(F.col("follower_id").alias("viewer_id"), "post_id", "author_id", "delivered_at")
    )


def live_runs(deliveries: DataFrame, as_of: datetime, ttl: timedelta = DEFAULT_CONFIG.mailbox_ttl) -> DataFrame:
    """Per viewer, the start of the live run of pushes: ``(viewer_id, run_start, last_push)``.

    Pushes ordered by time form runs that break where a gap exceeds ``ttl``; only the last run
    can be live, and only while ``as_of - last_push <= ttl``.

    Pushes are first reduced to time buckets of width ``ttl``: two pushes in one bucket are
    less than ``ttl`` apart, so a break can only fall between the last push of one non-empty
    bucket and the first push of the next. The window then runs over at most one row per
    viewer and elapsed ``ttl``, however many deliveries a viewer has.
    """
    as_of_us = F.unix_micros(F.lit(as_of).cast("timestamp"))
    runs = push_spans(deliveries, ttl).groupBy("viewer_id").agg(
        F.max(F.when(F.col("starts_run"), F.col("first_t"))).alias("run_start_t"),
        F.max("last_t").alias("last_t"),
    )
    return runs.where(as_of_us - F.col("last_t") <= F.lit(micros(ttl))).select(
        "viewer_id",
        F.timestamp_micros("run_start_t").alias("run_start"),
        F.timestamp_micros("last_t").alias("last_push"),
    )


def push_spans(deliveries: DataFrame, ttl: timedelta) -> DataFrame:
    """Each viewer's pushes by time buckets of width ``ttl``: the first and last, and whether a run starts there."""
    spans = (
        deliveries.select("viewer_id", F.unix_micros("delivered_at").alias("t"))
        .groupBy("viewer_id", F.floor(F.col("t") / F.lit(micros(ttl))).alias("bucket"))
        .agg(F.min("t").alias("first_t"), F.max("t").alias("last_t"))
    )
    prev_last_t = F.lag("last_t").over(Window.partitionBy("viewer_id").orderBy("bucket"))
    return spans.withColumn("starts_run", prev_last_t.isNull() | (F.col("first_t") - prev_last_t > F.lit(micros(ttl))))


def run_starts(posts: DataFrame, follows: DataFrame, as_of: datetime, ttl: timedelta, celebrities: DataFrame) -> DataFrame:
    """Start of the run of pushes that each live mailbox holds: ``(viewer_id, since)``.

    An edge sends its author's push times as arrays, and of the pushes within one time bucket of width ``ttl``
    only the first and the last, between which no run can break.
    """
    in_turn = Window.partitionBy("author_id").orderBy("t")
    bucket = F.floor(F.col("t") / F.lit(micros(ttl)))
    amid = F.coalesce(F.lag(bucket).over(in_turn) == F.lead(bucket).over(in_turn), F.lit(False))
    times = (
        authored(posts, celebrities).select("author_id", F.unix_micros("delivered_at").alias("t"))
        .select("author_id", "t", amid.alias("amid"), F.floor((F.row_number().over(in_turn) - 1) / TIMES_PER_ROW).alias("chunk"))
        .groupBy("author_id", "chunk").agg(F.collect_list("t").alias("times"), F.collect_list(F.when(~F.col("amid"), F.col("t"))).alias("ends"))
    )
    # The first push after the follow may lie amid a bucket.
    delivered = lambda column: F.filter(column, lambda t: t >= F.unix_micros("followed_at"))
    sent = delivering_edges(follows, celebrities).join(times, "author_id").select(
        F.col("follower_id").alias("viewer_id"), F.array_min(delivered("times")).alias("first"), delivered("ends").alias("ends"))
    parts = int(posts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pushes = sent.where("first IS NOT NULL").repartition(parts, "viewer_id").select(
        "viewer_id", F.explode(F.concat(F.array("first"), "ends")).alias("t")).select("viewer_id", F.timestamp_micros("t").alias("delivered_at"))
    # Fan-out reads them twice, to count followers and to deliver.
    checkpoint_root(posts.sparkSession)
    return live_runs(pushes, as_of, ttl).select("viewer_id", F.col("run_start").alias("since")).checkpoint()


def follows_since(follows: DataFrame, starts: DataFrame) -> DataFrame:
    """Follow edges that deliver to each viewer of ``starts`` only from its time ``since`` on.

    An edge delivers the posts made after it, so it may as well begin at that time.
    """
    begins = F.when(F.col("created_at").isNotNull(), F.greatest("created_at", "since"))
    own = starts.select(F.col("viewer_id").alias("follower_id"), "since")
    return follows.join(own, "follower_id").withColumn("created_at", begins).drop("since")


def mailbox_expiry(posts: DataFrame, follows: DataFrame, as_of: datetime, ttl: timedelta = DEFAULT_CONFIG.mailbox_ttl,
                   cap: int = DEFAULT_CONFIG.celebrity_cap) -> DataFrame:
    """Deliveries of each viewer's live run; whole mailboxes idle for more than ``ttl`` vanish.

    Entries never age out one by one: an old delivery stays while its run is live. Runs are found from
    push times, and then only their deliveries are made, where the posts are.
    """
    made, celebs = posts.where(F.col("created_at") <= F.lit(as_of)), celebrity_authors(follows, cap)
    starts = run_starts(made, follows, as_of, ttl, celebs)
    return fan_out(made, follows_since(follows, starts), cap, celebs)


def latest_entries(deliveries: DataFrame) -> DataFrame:
    """One entry per (viewer, post) at its latest delivery."""
    aggs = [F.max("delivered_at").alias("delivered_at")]
    if "author_id" in deliveries.columns:
        aggs.append(F.max("author_id").alias("author_id"))
    return deliveries.groupBy("viewer_id", "post_id").agg(*aggs)


def newest_entries(entries: DataFrame, size: int) -> DataFrame:
    """The ``size`` newest entries per viewer as ``mailbox_rank`` (ties to the larger post id).

    The filter on ``row_number`` lets Spark keep only ``size`` rows per viewer in each task
    before the shuffle.
    """
    w = Window.partitionBy("viewer_id").orderBy(F.col("delivered_at").desc(), F.col("post_id").desc())
    ranked = entries.withColumn("mailbox_rank", F.row_number().over(w)).where(F.col("mailbox_rank") <= F.lit(size))
    cols = ["viewer_id", "post_id"] + (["author_id"] if "author_id" in entries.columns else []) + [
        "delivered_at", "mailbox_rank"]
    return ranked.select(*cols)


def mailbox_trim(deliveries: DataFrame, size: int = DEFAULT_CONFIG.mailbox_size, unique: bool = False) -> DataFrame:
    """One entry per (viewer, post) at its latest delivery; the ``size`` newest per viewer.

    ``unique=True`` states that the deliveries already hold one row per (viewer, post), as
    fan-out output does, and skips the deduplication.
    """
    return newest_entries(deliveries if unique else latest_entries(deliveries), size)


def mailboxes(deliveries: DataFrame, as_of: datetime, ttl: timedelta = DEFAULT_CONFIG.mailbox_ttl,
              size: int = DEFAULT_CONFIG.mailbox_size, unique: bool = False, live: bool = False) -> DataFrame:
    """Mailboxes at read time: whole-mailbox expiry, then the newest ``size`` entries.

    A live run holds a viewer's newest pushes, so its entries are always a prefix of the
    viewer's entries ordered newest first. The newest ``size`` entries are therefore cut
    first, with a partial per-task limit, and only they meet the run starts; ranks are the
    same as ranking the live run alone. ``live=True`` states that the deliveries hold nothing
    else than live runs or their newest parts.
    """
    d = deliveries.where(F.col("delivered_at") <= F.lit(as_of))
    if live:
        return mailbox_trim(d, size, unique)
    runs = live_runs(d, as_of, ttl).select("viewer_id", "run_start")
    top = mailbox_trim(d, size, unique)
    return top.join(runs, "viewer_id").where(F.col("delivered_at") >= F.col("run_start")).drop("run_start")


def newest_live_entries(posts: DataFrame, follows: DataFrame, as_of: datetime, size: int = DEFAULT_CONFIG.mailbox_size,
                        ttl: timedelta | None = DEFAULT_CONFIG.mailbox_ttl, cap: int = DEFAULT_CONFIG.celebrity_cap,
                        celebrities: DataFrame | None = None, viewers: DataFrame | None = None,
                        carry: tuple[str, ...] = ()) -> DataFrame:
    """Mailboxes at ``as_of`` straight from posts and follows: the ``size`` newest entries of each live run, ranked.

    The same as ``mailboxes`` over all deliveries, or as ``mailbox_trim`` with ``ttl=None``, for everyone or the given
    ``viewers``. Deliveries are not sent to their viewers. Each follow edge sends the times of its author's newest
    posts, which are ranked among all of the viewer's. The ranks go back along the edge, and the entries are made where
    the posts are. What an edge keeps are always its newest posts, so ranks need no post ids. ``carry`` names
    further columns of ``posts`` to give out.
    """
    celebs = celebrities if celebrities is not None else celebrity_authors(follows, cap)
    edges = follows if viewers is None else follows.join(viewers.select(F.col("viewer_id").alias("follower_id")), "follower_id", "left_semi")
    parts = int(posts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    newest = Window.partitionBy("author_id").orderBy(F.desc("delivered_at"), F.desc("post_id"))
    # Posts of one instant are numbered by id, so that time and number order all posts as time and id do.
    numbered = (
        authored(posts.where(F.col("created_at") <= F.lit(as_of)), celebs, carry)
        .withColumn("n", F.row_number().over(newest)).where(F.col("n") <= F.lit(size))
        .withColumn("tie", F.row_number().over(Window.partitionBy("delivered_at").orderBy("post_id")))
        .groupBy("author_id").agg(F.sort_array(F.collect_list(F.struct("delivered_at", "tie", "post_id", *carry)), asc=False).alias("posts"))
    )
    pushed = numbered.select("author_id", F.transform("posts", lambda p: F.unix_micros(p["delivered_at"])).alias("times"),
                             F.transform("posts", lambda p: p["tie"]).alias("ties"))
    n_pushed = F.size(F.filter("times", lambda t: t >= F.unix_micros("followed_at")))
    sent = (
        delivering_edges(edges, celebs).join(pushed, "author_id").withColumn("n", n_pushed).where("n > 0")
        .select(F.col("follower_id").alias("viewer_id"), "author_id", F.slice("times", 1, F.col("n")).alias("t"), F.slice("ties", 1, F.col("n")).alias("tie"))
        .repartition(parts, "viewer_id").select("viewer_id", "author_id", F.inline(F.arrays_zip("t", "tie")))
    )
    order = Window.partitionBy("viewer_id").orderBy(F.desc("t"), F.desc("tie"))
    ranked = sent.withColumn("mailbox_rank", F.row_number().over(order)).where(F.col("mailbox_rank") <= F.lit(size))
    if ttl is not None:
        now = F.unix_micros(F.lit(as_of).cast("timestamp"))
        idle = F.coalesce(F.lag("t").over(order), now) - F.col("t") > F.lit(micros(ttl))
        gaps = F.sum(F.col("idle").cast("int")).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        ranked = ranked.withColumn("idle", idle).withColumn("gaps", gaps).where("gaps = 0")
    ranks = ranked.groupBy("viewer_id", "author_id").agg(F.sort_array(F.collect_list("mailbox_rank")).alias("ranks"))
    kept = ranks.repartition(parts, "author_id").join(numbered.select("author_id", "posts"), "author_id")
    entries = F.arrays_zip(F.slice("posts", 1, F.size("ranks")).alias("post"), F.col("ranks").alias("rank"))
    return kept.select("viewer_id", "author_id", F.inline(entries).alias("post", "mailbox_rank")).select(
        "viewer_id", "post.post_id", "author_id", "post.delivered_at", "mailbox_rank", *[f"post.{name}" for name in carry])


def social_candidates(mailbox: DataFrame, k: int = DEFAULT_CONFIG.per_source_limit, carry: tuple[str, ...] = ()) -> DataFrame:
    """The ``k`` newest mailbox entries per viewer, in mailbox order, tagged 'social'."""
    return mailbox.where(F.col("mailbox_rank") <= F.lit(k)).select(
        "viewer_id", "post_id", F.lit("social").alias("source"), F.col("mailbox_rank").cast("int").alias("source_rank"), *carry
    )


def pull_celebrity_posts(posts: DataFrame, follows: DataFrame, as_of: datetime,
                         cap: int = DEFAULT_CONFIG.celebrity_cap, k: int = DEFAULT_CONFIG.per_source_limit,
                         celebrities: DataFrame | None = None) -> DataFrame:
    """Pull-on-read for celebrities: each follower gets the author's ``k`` newest posts.

    Fan-out skips celebrity posts, so their followers read them at request time instead. The
    newest-``k`` cut happens per author before the join with the follower edges, so the output
    is at most ``k`` rows per celebrity edge.
    """
    celebs = celebrities if celebrities is not None else celebrity_authors(follows, cap)
    celeb_ids = celebs.select("author_id")
    w = Window.partitionBy("author_id").orderBy(F.col("created_at").desc(), F.col("post_id").desc())
    newest = (
        posts.where(F.col("created_at") <= F.lit(as_of))
        .select("post_id", F.col("user_id").alias("author_id"), "created_at")
        .join(F.broadcast(celeb_ids), "author_id", "left_semi")
        .withColumn("author_rank", F.row_number().over(w))
        .where(F.col("author_rank") <= F.lit(k))
        .dropDuplicates(["post_id"])
    )
    # ``newest`` holds at most k rows per celebrity. A copy of them for every slice of followers lets
    # the edges of one celebrity, who may own a third of all rows, spread over all tasks.
    parts = int(posts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    newest = newest.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    edges = follows.select(F.col("followee_id").alias("author_id"), F.col("follower_id").alias("viewer_id"),
                           F.pmod(F.xxhash64("follower_id"), F.lit(parts)).cast("int").alias("slice"))
    # Copies are removed among the edges and the posts, so what they make is unique and need not be sent on.
    edges = edges.join(F.broadcast(celeb_ids), "author_id", "left_semi").repartition(parts, "author_id", "slice").distinct()
    return edges.join(newest, ["author_id", "slice"]).select(
        "viewer_id", "post_id", "author_id", "created_at", F.col("author_rank").cast("int")
    )
