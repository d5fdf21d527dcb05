"""Shared fragments of the reference SQL (DuckDB dialect) used to check the jobs.

Views are named like the stored tables. The read instant is 2026-03-01 00:00:00 UTC.
"""

AS_OF_TS = "TIMESTAMPTZ '2026-03-01 00:00:00+00'"
AS_OF_MS = 1772323200000
AS_OF_S = 1772323200

# Followees with at least 10,000 distinct followers.
CELEBS = """celebs AS (
  SELECT followee_id AS author_id, count(DISTINCT follower_id) AS follower_count
  FROM follows GROUP BY followee_id HAVING count(DISTINCT follower_id) >= 10000
)"""

# One delivery per post and follower of a non-celebrity author, followed by the post's time.
DELIVERIES = """deliveries AS (
  SELECT DISTINCT f.follower_id AS viewer_id, p.post_id, p.user_id AS author_id, p.created_at AS delivered_at
  FROM posts p JOIN follows f ON f.followee_id = p.user_id AND f.created_at <= p.created_at
  WHERE NOT EXISTS (SELECT 1 FROM celebs c WHERE c.author_id = p.user_id)
)"""

# Deliveries up to the read instant, split into runs at gaps over 24 hours.
RUNS = f"""d_asof AS (SELECT * FROM deliveries WHERE delivered_at <= {AS_OF_TS}),
d_gap AS (
  SELECT *, lag(delivered_at) OVER (PARTITION BY viewer_id ORDER BY delivered_at) AS prev_at FROM d_asof
),
d_run AS (
  SELECT *, sum(CASE WHEN prev_at IS NULL OR epoch_us(delivered_at) - epoch_us(prev_at) > 86400000000 THEN 1 ELSE 0 END)
    OVER (PARTITION BY viewer_id ORDER BY delivered_at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_no
  FROM d_gap
),
d_last AS (SELECT viewer_id, max(run_no) AS run_no, max(delivered_at) AS last_push FROM d_run GROUP BY viewer_id),
live AS (
  SELECT r.viewer_id, r.post_id, r.author_id, r.delivered_at FROM d_run r JOIN d_last l
    ON r.viewer_id = l.viewer_id AND r.run_no = l.run_no
  WHERE epoch_us({AS_OF_TS}) - epoch_us(l.last_push) <= 86400000000
)"""

# Mailboxes: live run, one entry per post at its latest delivery, newest 500.
MAILBOXES = """mb_latest AS (
  SELECT viewer_id, post_id, max(author_id) AS author_id, max(delivered_at) AS delivered_at FROM live GROUP BY viewer_id, post_id
),
mailboxes AS (
  SELECT * FROM (
    SELECT viewer_id, post_id, author_id, delivered_at,
      CAST(row_number() OVER (PARTITION BY viewer_id ORDER BY delivered_at DESC, post_id DESC) AS INTEGER) AS mailbox_rank
    FROM mb_latest) WHERE mailbox_rank <= 500
)"""

SEEN = f"""seen AS (
  SELECT DISTINCT user_id AS viewer_id, post_id FROM impressions WHERE "timestamp" >= {AS_OF_MS} - 86400000
)"""

VIEWERS = """viewers AS (
  SELECT DISTINCT user_id AS viewer_id FROM feed_requests WHERE user_id IN (SELECT user_id FROM users)
)"""

# Followed, unseen candidates scored by the heuristic, shortlisted, author-capped and paged.
def followed_page(suffix: str = "", seen: str = "seen") -> str:
    """CTEs ``social``, ``unseen``, ... ``page`` (each name + suffix) over ``mailboxes``, ``viewers`` and ``seen``."""
    x = suffix
    return f"""social{x} AS (
  SELECT m.viewer_id, m.post_id, m.mailbox_rank FROM mailboxes m
  WHERE m.mailbox_rank <= 100 AND m.viewer_id IN (SELECT viewer_id FROM viewers)
),
unseen{x} AS (
  SELECT s.* FROM social{x} s WHERE NOT EXISTS (SELECT 1 FROM {seen} x WHERE x.viewer_id = s.viewer_id AND x.post_id = s.post_id)
),
cand{x} AS (
  SELECT u.viewer_id, u.post_id, u.mailbox_rank, p.user_id AS author_id, p.created_at, p.like_count
  FROM unseen{x} u JOIN posts p ON p.post_id = u.post_id
),
cand_max{x} AS (
  SELECT *, max(like_count) OVER (PARTITION BY viewer_id) AS m FROM cand{x}
),
scored{x} AS (
  SELECT viewer_id, post_id, mailbox_rank, author_id,
    floor((0.5 * exp(-((epoch_us(TIMESTAMPTZ '2026-03-01 00:00:00+00') - epoch_us(created_at)) / 3600000000.0) / 48.0)
           + 0.5 * (CAST(like_count AS DOUBLE) / CAST(CASE WHEN m > 0 THEN m ELSE 1 END AS DOUBLE))) * 10000.0 + 0.5) / 10000.0 AS rank_score
  FROM cand_max{x}
),
shortlist{x} AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY viewer_id ORDER BY rank_score DESC, mailbox_rank) AS sl FROM scored{x})
  WHERE sl <= 60
),
capped{x} AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY viewer_id, author_id ORDER BY sl) AS a FROM shortlist{x}) WHERE a <= 2
),
page{x} AS (
  SELECT * FROM (
    SELECT viewer_id, CAST(row_number() OVER (PARTITION BY viewer_id ORDER BY sl) AS INTEGER) AS position,
      post_id, author_id, rank_score FROM capped{x})
  WHERE position <= 20
)"""


FOLLOWED_PAGE = followed_page()


def with_ctes(*parts: str) -> str:
    return "WITH " + ",\n".join(parts) + "\n"

# Feature views at the read instant.
FOLLOWER_COUNTS = """fcount AS (SELECT followee_id AS user_id, count(DISTINCT follower_id) AS n FROM follows GROUP BY followee_id)"""

USER_STATS_VIEW = f"""user_stats AS (
  SELECT u.user_id, coalesce(fr.n, 0) AS follower_count, coalesce(fg.n, 0) AS following_count,
    coalesce(ps.n, 0) AS total_posts, CAST(NULL AS FLOAT) AS avg_engagement_rate, iv.vector AS interest_vector,
    {AS_OF_TS} AS event_timestamp
  FROM users u
  LEFT JOIN fcount fr ON fr.user_id = u.user_id
  LEFT JOIN (SELECT follower_id AS user_id, count(DISTINCT followee_id) AS n FROM follows GROUP BY follower_id) fg
    ON fg.user_id = u.user_id
  LEFT JOIN (SELECT user_id, count(*) AS n FROM posts GROUP BY user_id) ps ON ps.user_id = u.user_id
  LEFT JOIN interest_vectors iv ON iv.user_id = u.user_id
)"""

POST_STATS_VIEW = f"""post_stats AS (
  SELECT p.post_id, p.user_id AS author_id, CAST(p.like_count AS BIGINT) AS like_count, CAST(0 AS BIGINT) AS comment_count,
    CAST(CASE WHEN p.media_key IS NOT NULL THEN 1 ELSE 0 END AS BIGINT) AS has_media,
    CAST(coalesce(strlen(p.content), 0) AS BIGINT) AS content_length,
    coalesce(fr.n, 0) AS author_follower_count, pv.vector AS embedding, {AS_OF_TS} AS event_timestamp
  FROM posts p LEFT JOIN fcount fr ON fr.user_id = p.user_id LEFT JOIN post_vectors pv ON pv.post_id = p.post_id
)"""

AFFINITY_VIEW = f"""aff_pairs AS (
  SELECT l.user_id, p.user_id AS author_id, count(*) AS interaction_count
  FROM likes l JOIN posts p ON p.post_id = l.post_id GROUP BY l.user_id, p.user_id
),
user_author_affinity AS (
  SELECT user_id, author_id, interaction_count,
    CAST(CAST(interaction_count AS DOUBLE) / CAST((SELECT max(interaction_count) FROM aff_pairs) AS DOUBLE) AS FLOAT) AS affinity_score,
    {AS_OF_TS} AS event_timestamp
  FROM aff_pairs
)"""

POST_CACHE = f"""last_like AS (SELECT post_id, max(created_at) AS last_like FROM likes WHERE created_at <= {AS_OF_TS} GROUP BY post_id),
post_written AS (
  SELECT p.*, greatest(CASE WHEN p.created_at <= {AS_OF_TS} THEN p.created_at END, ll.last_like) AS updated_at
  FROM posts p LEFT JOIN last_like ll ON ll.post_id = p.post_id
),
post_cache AS (
  SELECT post_id, CAST(like_count AS DOUBLE) AS like_count, epoch_us(created_at) / 1000000.0 AS created_at_ts,
    CAST(coalesce(length(content), 0) AS DOUBLE) AS content_length,
    CASE WHEN media_key IS NOT NULL THEN 1.0 ELSE 0.0 END AS has_media, updated_at
  FROM post_written WHERE updated_at IS NOT NULL AND epoch_us({AS_OF_TS}) - epoch_us(updated_at) <= 7200000000
)"""

USER_CACHE = f"""user_cache AS (
  SELECT user_id, 0.0 AS follow_count, 0.0 AS post_count, 0.0 AS avg_engagement, created_at AS updated_at
  FROM users WHERE created_at <= {AS_OF_TS} AND epoch_us({AS_OF_TS}) - epoch_us(created_at) <= 3600000000
)"""

SERVED = """served AS (SELECT DISTINCT user_id AS viewer_id, post_id FROM impressions)"""


def cosine_sql(a: str, b: str) -> str:
    """Cosine of two float lists in doubles; 0.0 when missing, empty, all zero or of unequal length."""
    da, db = f"CAST({a} AS DOUBLE[])", f"CAST({b} AS DOUBLE[])"
    na, nb = f"sqrt(list_dot_product({da}, {da}))", f"sqrt(list_dot_product({db}, {db}))"
    return (f"CASE WHEN {a} IS NULL OR {b} IS NULL OR len({a}) = 0 OR len({a}) <> len({b}) "
            f"OR {na} = 0 OR {nb} = 0 THEN 0.0 "
            f"ELSE greatest(-1.0, least(1.0, list_dot_product({da}, {db}) / ({na} * {nb}))) END")


SIMILARITY = f"""sims AS (
  SELECT s.viewer_id, s.post_id, {cosine_sql('iv.vector', 'pv.vector')} AS similarity
  FROM served s LEFT JOIN interest_vectors iv ON iv.user_id = s.viewer_id LEFT JOIN post_vectors pv ON pv.post_id = s.post_id
)"""


def pclick_sql(created_at_ts: str, like_count: str, has_media: str, affinity: str, rate: str, cached: str,
               similarity: str) -> str:
    """The click score in DuckDB with the same term order as the Spark expression."""
    age_h = f"greatest(0.0, ({AS_OF_S}.0 - coalesce(CAST({created_at_ts} AS DOUBLE), {AS_OF_S}.0)) / 3600.0)"
    likes = f"coalesce(CAST({like_count} AS DOUBLE), 0.0)"
    media = f"(CASE WHEN coalesce(CAST({has_media} AS DOUBLE), 0.0) <> 0.0 THEN 0.1 ELSE 0.0 END)"
    fallback = (f"least(1.0, coalesce(CASE WHEN CAST({rate} AS DOUBLE) <> 0 THEN CAST({rate} AS DOUBLE) END, "
                f"CAST({cached} AS DOUBLE), 0.5))")
    aff = f"coalesce(CASE WHEN CAST({affinity} AS DOUBLE) <> 0 THEN CAST({affinity} AS DOUBLE) END, {fallback})"
    t = f"coalesce(CASE WHEN CAST({similarity} AS DOUBLE) <> 0 THEN CAST({similarity} AS DOUBLE) END, 0.5)"
    topic = f"greatest(0.0, least(1.0, ({t} + 1.0) / 2.0))"
    raw = (f"CAST(0.35 AS DOUBLE) * exp(-{age_h} / 24.0) + CAST(0.25 AS DOUBLE) * ({likes} / ({likes} + 10.0) + {media}) "
           f"+ CAST(0.20 AS DOUBLE) * {aff} + CAST(0.15 AS DOUBLE) * {topic} + CAST(0.05 AS DOUBLE) * 0.5")
    return f"floor(greatest(0.0, least(1.0, {raw})) * 10000.0 + 0.5) / 10000.0"
