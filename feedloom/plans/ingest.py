"""Write-path jobs: registrations, follow and like calls, post creation with media, new-post
events and their decoding, typed loads of the system of record, and follower lists."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, functions as F

from feedloom.config import DEFAULT_AS_OF
from feedloom.operators import features as ft
from feedloom.operators import ingest as ig
from feedloom.session import new_work_dir
from feedloom.sources import schemas
from feedloom.sources.sinks import write_messages
from feedloom.sources.tables import Tables


def run_register_users(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Validate registrations in arrival order; append admitted users with their zero feature
    cache and a cold-start interest vector."""
    t = Tables(spark, root)
    out = out or new_work_dir(spark, "registrations")
    reg = ig.register_users(t.users, t.user_requests)
    reg.write.mode("errorifexists").parquet(f"{out}/registrations")
    reg = spark.read.parquet(f"{out}/registrations")
    ig.admitted_users(reg).write.mode("errorifexists").parquet(f"{out}/users_added")
    ig.new_user_cache(reg).write.mode("errorifexists").parquet(f"{out}/user_cache")
    ig.new_user_interests(reg).write.mode("errorifexists").parquet(f"{out}/interest_vectors")
    return reg.select("seq", "username", "display_name", "status", "user_id")


def run_apply_follow_requests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Replay follow and unfollow calls; write the resulting follow graph."""
    t = Tables(spark, root)
    out = out or new_work_dir(spark, "follow-calls")
    applied = ig.apply_follows(t.follows, t.users, t.action_requests)
    applied.write.mode("errorifexists").parquet(f"{out}/applied")
    applied = spark.read.parquet(f"{out}/applied")
    ig.follows_after(t.follows, applied).write.mode("errorifexists").parquet(f"{out}/follows")
    return applied.select("seq", "action", "follower_id", "followee_id", "status")


def run_apply_like_requests(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF,
                            out: str | None = None) -> DataFrame:
    """Accept new likes, raise like counters and rewrite the cache of posts that gained a like."""
    t = Tables(spark, root)
    out = out or new_work_dir(spark, "like-calls")
    applied = ig.apply_likes(t.likes, t.posts, t.action_requests)
    applied.write.mode("errorifexists").parquet(f"{out}/applied")
    applied = spark.read.parquet(f"{out}/applied")
    ok = applied.where(F.col("status") == "ok")
    ok.select("user_id", "post_id", F.col("requested_at").alias("created_at")).write.parquet(f"{out}/likes_added")
    raised = ig.raise_like_counts(t.posts, applied)
    raised.write.mode("errorifexists").parquet(f"{out}/posts")
    gained = ok.select("post_id").distinct()
    all_likes = t.likes.unionByName(ok.select("user_id", "post_id", F.col("requested_at").alias("created_at")))
    cache = ft.post_cache_entries(raised.join(gained, "post_id", "left_semi"), all_likes, as_of)
    cache.write.mode("errorifexists").parquet(f"{out}/post_cache")
    return applied.select("seq", "user_id", "post_id", "status")


def run_like_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stored like counters raised by the likes newly accepted from the action log."""
    t = Tables(spark, root)
    applied = ig.apply_likes(t.likes, t.posts, t.action_requests)
    return ig.raise_like_counts(t.posts, applied).select("post_id", F.col("like_count").cast("long"))


def run_ingest_post_requests(spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF,
                             out: str | None = None) -> DataFrame:
    """Validate create-post requests; store media, append posts, seed the post cache, emit events."""
    t = Tables(spark, root)
    out = out or new_work_dir(spark, "post-requests")
    ingested = ig.ingest_posts(t.users, t.post_requests)
    ingested.write.mode("errorifexists").parquet(f"{out}/ingested")
    ingested = spark.read.parquet(f"{out}/ingested")
    ok_seqs = ingested.where(F.col("status") == "ok").select("seq")
    media = ig.decoded_media(t.post_requests.join(ok_seqs, "seq", "left_semi"))
    media.write.mode("errorifexists").partitionBy("media_type").parquet(f"{out}/media")
    new_posts = ig.accepted_posts(ingested)
    new_posts.write.mode("errorifexists").parquet(f"{out}/posts_added")
    no_likes = spark.createDataFrame([], schemas.LIKES)
    ft.post_cache_entries(new_posts, no_likes, as_of).write.mode("errorifexists").parquet(f"{out}/post_cache")
    write_messages(ig.new_post_events(new_posts).select("post_id", "user_id", "content"), f"{out}/post_events")
    return ingested.select("seq", "status", "post_id", "has_media", "content_length")


def run_ingest_media(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Decoded media of post requests, written partitioned by media type and read back."""
    out = out or new_work_dir(spark, "media")
    media = ig.decoded_media(Tables(spark, root).post_requests)
    media.write.mode("errorifexists").partitionBy("media_type").parquet(out)
    back = spark.read.parquet(out)
    return back.select("seq", "media_key", "media_type", "content_type", "n_bytes", "data")


def run_new_post_events(spark: SparkSession, root: str, sink: str | None = None) -> DataFrame:
    """The new-post event of every stored post, also written to a message sink."""
    events = ig.new_post_events(Tables(spark, root).posts)
    sink = sink or new_work_dir(spark, "post-topic")
    events.select("payload").withColumnRenamed("payload", "value").write.mode("errorifexists").parquet(sink)
    return events.select("post_id", "user_id", "content", "payload")


def run_parse_new_post_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Valid new-post events once each; invalid messages go to a dead-letter table."""
    out = out or new_work_dir(spark, "post-events")
    valid, dead = ig.parse_post_events(Tables(spark, root).post_events)
    dead.write.mode("errorifexists").parquet(f"{out}/dead_letters")
    return valid.select("msg_partition", "msg_offset", "msg_ts", "post_id", "user_id", "content")


def run_load_entity_tables(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Typed copies of users, follows, posts and likes with keys checked; rejects quarantined."""
    t = Tables(spark, root)
    lake = lake or new_work_dir(spark, "lake")
    counts = []
    for name, (required, key) in ig.ENTITY_KEYS.items():
        flagged = ig.keyed_load(t.read(name), required, key)
        flagged.write.mode("errorifexists").parquet(f"{lake}/_staging/{name}")
        flagged = spark.read.parquet(f"{lake}/_staging/{name}")
        good = flagged.where(~F.col("_rejected")).drop("_rejected")
        if name == "posts":
            writer = good.withColumn("created_date", F.to_date("created_at")).write.partitionBy("created_date")
        else:
            writer = good.write
        writer = writer.mode("errorifexists")
        writer.parquet(f"{lake}/{name}")
        flagged.where(F.col("_rejected")).drop("_rejected").write.mode("errorifexists").parquet(f"{lake}/quarantine/{name}")
        counts.append(flagged.agg(
            F.count(F.lit(1)).alias("rows_read"),
            F.count_if(~F.col("_rejected")).alias("rows_written"),
            F.count_if(F.col("_rejected")).alias("rows_rejected"),
        ).select(F.lit(name).alias("table_name"), "rows_read", "rows_written", "rows_rejected"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def run_follower_lists(spark: SparkSession, root: str) -> DataFrame:
    """Every user's sorted follower ids, empty when nobody follows them."""
    t = Tables(spark, root)
    return ig.follower_lists(t.users, t.follows)


FOLLOW_CALLS = """calls AS (
  SELECT DISTINCT ON (seq) seq, action, user_id AS follower_id, target_id AS followee_id, requested_at
  FROM action_requests WHERE action IN ('follow', 'unfollow') ORDER BY seq
),
marked AS (
  SELECT c.*, c.follower_id = c.followee_id AS is_self,
    (c.follower_id NOT IN (SELECT user_id FROM users) OR c.followee_id NOT IN (SELECT user_id FROM users)) AS unknown_end,
    EXISTS (SELECT 1 FROM follows f WHERE f.follower_id = c.follower_id AND f.followee_id = c.followee_id) AS initial
  FROM calls c
),
effects AS (
  SELECT *, CASE WHEN action = 'unfollow' THEN false WHEN NOT is_self AND NOT unknown_end THEN true END AS effect FROM marked
),
states AS (
  SELECT *, coalesce(last_value(effect IGNORE NULLS) OVER (PARTITION BY follower_id, followee_id ORDER BY seq
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), initial) AS before FROM effects
)"""

APPLY_FOLLOW_REQUESTS_SQL = "WITH " + FOLLOW_CALLS + """
SELECT seq, action, follower_id, followee_id,
  CASE WHEN action = 'unfollow' THEN 'ok' WHEN is_self THEN 'self_follow' WHEN unknown_end THEN 'unknown_user'
       WHEN before THEN 'duplicate' ELSE 'ok' END AS status
FROM states"""

LIKE_CALLS = """calls AS (
  SELECT DISTINCT ON (seq) seq, user_id, target_id AS post_id, requested_at FROM action_requests WHERE action = 'like' ORDER BY seq
),
marked AS (
  SELECT c.*, c.post_id IN (SELECT post_id FROM posts) AS known,
    EXISTS (SELECT 1 FROM likes l WHERE l.user_id = c.user_id AND l.post_id = c.post_id) AS liked
  FROM calls c
),
ranked AS (
  SELECT *, CASE WHEN known THEN row_number() OVER (PARTITION BY user_id, post_id, known ORDER BY seq) END AS rn FROM marked
),
decided AS (
  SELECT seq, user_id, post_id,
    CASE WHEN NOT known THEN 'unknown_post' WHEN liked OR rn > 1 THEN 'duplicate' ELSE 'ok' END AS status
  FROM ranked
)"""

APPLY_LIKE_REQUESTS_SQL = "WITH " + LIKE_CALLS + "\nSELECT seq, user_id, post_id, status FROM decided"

LIKE_COUNTS_SQL = "WITH " + LIKE_CALLS + """
SELECT p.post_id, CAST(p.like_count + coalesce(g.n, 0) AS BIGINT) AS like_count
FROM posts p LEFT JOIN (SELECT post_id, count(*) AS n FROM decided WHERE status = 'ok' GROUP BY post_id) g
  ON g.post_id = p.post_id"""

NEW_POST_EVENTS_SQL = """SELECT post_id, user_id, coalesce(content, '') AS content,
  to_json(struct_pack(post_id := post_id, user_id := user_id, content := coalesce(content, ''))) AS payload
FROM posts"""

PARSE_NEW_POST_EVENTS_SQL = """WITH parsed AS (
  SELECT msg_partition, msg_offset, msg_ts, CAST(payload AS JSON) AS j FROM post_events WHERE json_valid(payload)
),
fields AS (
  SELECT msg_partition, msg_offset, msg_ts,
    CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.post_id') = 'VARCHAR' THEN j ->> '$.post_id' END AS post_id,
    CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.user_id') = 'VARCHAR' THEN j ->> '$.user_id' END AS user_id,
    CASE WHEN json_type(j) = 'OBJECT' THEN coalesce(j ->> '$.content', '') END AS content
  FROM parsed
)
SELECT DISTINCT msg_partition, msg_offset, msg_ts, post_id, user_id, content FROM fields
WHERE post_id IS NOT NULL AND post_id <> '' AND user_id IS NOT NULL AND user_id <> ''"""


def _load_counts(name: str, required: list[str], key: list[str]) -> str:
    nulls = " OR ".join(f"{c} IS NULL" for c in required)
    keys = ", ".join(key)
    return f"""SELECT '{name}' AS table_name, count(*) AS rows_read,
  count(*) FILTER (WHERE NOT rejected) AS rows_written, count(*) FILTER (WHERE rejected) AS rows_rejected
FROM (SELECT ({nulls}) OR count(*) OVER (PARTITION BY {keys}) > 1 AS rejected FROM {name})"""


LOAD_ENTITY_TABLES_SQL = "\nUNION ALL\n".join(_load_counts(n, r, k) for n, (r, k) in ig.ENTITY_KEYS.items())

FOLLOWER_LISTS_SQL = """SELECT u.user_id, coalesce(f.followers, CAST([] AS VARCHAR[])) AS followers,
  CAST(coalesce(len(f.followers), 0) AS BIGINT) AS follower_count
FROM users u LEFT JOIN (
  SELECT followee_id, list(DISTINCT follower_id ORDER BY follower_id) AS followers FROM follows GROUP BY followee_id
) f ON f.followee_id = u.user_id"""

# Checks of the columns whose values are fixed; generated ids are left out.
REGISTER_USERS_STATUS_SQL = """WITH r AS (
  SELECT seq, username, display_name, username IS NOT NULL AND length(username) BETWEEN 3 AND 100 AS valid,
    lower(strip_accents(username)) AS k
  FROM user_requests
),
v AS (
  SELECT seq, k IN (SELECT lower(strip_accents(username)) FROM users) AS held,
    row_number() OVER (PARTITION BY k ORDER BY seq) AS rn
  FROM r WHERE valid
)
SELECT r.seq, r.username, r.display_name,
  CASE WHEN NOT r.valid THEN 'invalid' WHEN v.held OR v.rn > 1 THEN 'taken' ELSE 'ok' END AS status
FROM r LEFT JOIN v ON v.seq = r.seq"""

_MEDIA_OK = """media_base64 IS NOT NULL AND media_base64 <> '' AND media_type IN ('image', 'video')
  AND regexp_full_match(regexp_replace(media_base64, '[^A-Za-z0-9+/=]', '', 'g'),
                        '([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?')"""

INGEST_MEDIA_FIXED_SQL = f"""SELECT seq, media_type, CASE media_type WHEN 'image' THEN 'image/jpeg' ELSE 'video/mp4' END AS content_type,
  CAST(octet_length(from_base64(regexp_replace(media_base64, '[^A-Za-z0-9+/=]', '', 'g'))) AS INTEGER) AS n_bytes
FROM post_requests WHERE {_MEDIA_OK}"""

INGEST_POST_REQUESTS_FIXED_SQL = f"""WITH s AS (
  SELECT *,
    CASE WHEN media_type IS NOT NULL AND media_type NOT IN ('image', 'video') THEN 'invalid'
         WHEN user_id IS NULL OR user_id NOT IN (SELECT user_id FROM users) THEN 'unknown_author' ELSE 'ok' END AS status
  FROM post_requests
)
SELECT seq, status,
  CASE WHEN status = 'ok' THEN coalesce({_MEDIA_OK}, false) END AS has_media,
  CASE WHEN status = 'ok' THEN CAST(coalesce(length(content), 0) AS INTEGER) END AS content_length
FROM s"""


def run_follower_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every user's followers in pages of 100."""
    t = Tables(spark, root)
    return ig.follower_pages(t.users, t.follows)


FOLLOWER_PAGES_SQL = """WITH e AS (SELECT DISTINCT followee_id, follower_id FROM follows),
n AS (SELECT *, row_number() OVER (PARTITION BY followee_id ORDER BY follower_id) - 1 AS i,
  count(*) OVER (PARTITION BY followee_id) AS c FROM e)
SELECT u.user_id, CAST(coalesce(i // 100 + 1, 1) AS INT) AS page,
  coalesce(list(follower_id ORDER BY follower_id) FILTER (follower_id IS NOT NULL), []) AS followers,
  coalesce(max(c), 0) AS follower_count
FROM users u LEFT JOIN n ON n.followee_id = u.user_id GROUP BY u.user_id, coalesce(i // 100 + 1, 1)"""


def run_reconcile_stores(spark: SparkSession, root: str) -> DataFrame:
    """Posts on which the stored posts, the message log and the vector store disagree."""
    t = Tables(spark, root)
    return ig.store_differences(t.posts, t.likes, ig.parse_post_events(t.post_events)[0], t.post_vectors)


RECONCILE_STORES_SQL = f"""WITH e AS ({PARSE_NEW_POST_EVENTS_SQL}),
l AS (SELECT post_id, count(*) AS n FROM likes GROUP BY post_id)
SELECT post_id, 'no_event' AS issue FROM posts WHERE post_id NOT IN (SELECT post_id FROM e)
UNION ALL SELECT post_id, 'no_vector' FROM posts WHERE post_id NOT IN (SELECT post_id FROM post_vectors)
UNION SELECT p.post_id, 'event_author' FROM posts p JOIN e USING (post_id) WHERE e.user_id <> p.user_id
UNION SELECT p.post_id, 'vector_author' FROM posts p JOIN post_vectors v USING (post_id) WHERE v.user_id <> p.user_id
UNION ALL SELECT post_id, 'like_count' FROM posts LEFT JOIN l USING (post_id) WHERE like_count <> coalesce(n, 0)
UNION ALL SELECT post_id, 'media_lost' FROM posts WHERE media_type IS NOT NULL AND media_key IS NULL
UNION SELECT post_id, 'event_without_post' FROM e WHERE post_id NOT IN (SELECT post_id FROM posts)
UNION ALL SELECT post_id, 'vector_without_post' FROM post_vectors WHERE post_id NOT IN (SELECT post_id FROM posts)"""
