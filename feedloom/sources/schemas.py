"""Declared schemas of every stored table. Reads never infer types."""

from pyspark.sql import types as T

S, L, I, D, F, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.FloatType(), T.TimestampType()
VECTOR = T.ArrayType(T.FloatType())


def _schema(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


USERS = _schema(("user_id", S), ("username", S), ("display_name", S), ("created_at", TS))
USER_REQUESTS = _schema(("seq", L), ("username", S), ("display_name", S), ("requested_at", TS))
FOLLOWS = _schema(("follower_id", S), ("followee_id", S), ("created_at", TS))
POSTS = _schema(("post_id", S), ("user_id", S), ("content", S), ("media_key", S), ("media_type", S),
                ("like_count", I), ("created_at", TS))
POST_REQUESTS = _schema(("seq", L), ("user_id", S), ("content", S), ("media_base64", S), ("media_type", S),
                        ("requested_at", TS))
LIKES = _schema(("user_id", S), ("post_id", S), ("created_at", TS))
ACTION_REQUESTS = _schema(("seq", L), ("action", S), ("user_id", S), ("target_id", S), ("requested_at", TS))
POST_EVENTS = _schema(("msg_partition", I), ("msg_offset", L), ("msg_ts", TS), ("payload", S))
IMPRESSIONS = _schema(("user_id", S), ("post_id", S), ("timestamp", L))
POST_VECTORS = _schema(("post_id", S), ("vector", VECTOR), ("user_id", S), ("created_at_ts", D),
                       ("content_preview", S))
INTEREST_VECTORS = _schema(("user_id", S), ("vector", VECTOR), ("updated_at", TS))
FEED_REQUESTS = _schema(("request_id", L), ("user_id", S), ("requested_at", TS), ("feed_seconds", D),
                        ("ranking_seconds", D), ("feature_mode", S), ("scorer", S))

# Payload of a new-post message.
NEW_POST_EVENT = _schema(("post_id", S), ("user_id", S), ("content", S))

# Feature views as written to snapshots.
USER_STATS = _schema(("user_id", S), ("follower_count", L), ("following_count", L), ("total_posts", L),
                     ("avg_engagement_rate", F), ("interest_vector", VECTOR), ("event_timestamp", TS))
POST_STATS = _schema(("post_id", S), ("author_id", S), ("like_count", L), ("comment_count", L),
                     ("has_media", L), ("content_length", L), ("author_follower_count", L),
                     ("embedding", VECTOR), ("event_timestamp", TS))
USER_AUTHOR_AFFINITY = _schema(("user_id", S), ("author_id", S), ("interaction_count", L),
                               ("affinity_score", F), ("event_timestamp", TS))

TABLES = {
    "users": USERS,
    "user_requests": USER_REQUESTS,
    "follows": FOLLOWS,
    "posts": POSTS,
    "post_requests": POST_REQUESTS,
    "likes": LIKES,
    "action_requests": ACTION_REQUESTS,
    "post_events": POST_EVENTS,
    "impressions": IMPRESSIONS,
    "post_vectors": POST_VECTORS,
    "interest_vectors": INTEREST_VECTORS,
    "feed_requests": FEED_REQUESTS,
}
