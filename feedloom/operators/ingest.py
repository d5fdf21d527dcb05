"""Validated ingest of write requests and logs, set-at-a-time.

Each request row comes back with a ``status``; accepted rows are what gets appended. Requests
carry ``seq`` for arrival order, and decisions that depend on earlier requests are expressed as
windows over the key they concern, so the whole log is validated in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from feedloom.config import DEFAULT_CONFIG
from feedloom.functions.scalars import clean_base64, code_points, is_padded_base64, seeded_uniform_vector, stable_uuid
from feedloom.operators.ranking import positions_within

# Usernames are compared ignoring case and accents (but not spaces), as a case- and
# accent-insensitive database collation does.
USERNAME_COLLATION = "UNICODE_CI_AI"


def username_key(c) -> F.Column:
    return F.collate(F.col(c) if isinstance(c, str) else c, USERNAME_COLLATION)


def register_users(users: DataFrame, requests: DataFrame) -> DataFrame:
    """Status per registration request: 'invalid', 'taken' or 'ok', with a fresh id when ok.

    A name is invalid when null or outside 3..100 code points as given. A valid name is taken
    when an existing user, or an earlier request, already holds it under the collation; the
    first valid request for a free name wins. Ids are derived from ``seq``.
    """
    name = F.col("username")
    valid = name.isNotNull() & F.char_length(name).between(3, 100)
    r = requests.select("seq", "username", "display_name", "requested_at", valid.alias("_valid"))
    existing = users.select(username_key("username").alias("_k")).distinct().withColumn("_exists", F.lit(True))
    v = r.where("_valid").withColumn("_k", username_key("username")).join(existing, "_k", "left")
    # The first claim per name is found with a min aggregate joined back, so a name claimed by
    # a very large share of requests is combined map-side, not ordered in one task.
    firsts = v.groupBy("_k").agg(F.min("seq").alias("_first_seq"))
    v = v.join(firsts, "_k").withColumn("_first", F.col("seq") == F.col("_first_seq"))
    ok = F.col("_first") & F.col("_exists").isNull()
    decided = v.select("seq", F.when(ok, F.lit("ok")).otherwise(F.lit("taken")).alias("_status"))
    out = r.join(decided, "seq", "left")
    status = F.when(~F.col("_valid"), F.lit("invalid")).otherwise(F.col("_status"))
    return out.select(
        "seq", "username", "display_name", status.alias("status"),
        F.when(status == F.lit("ok"), stable_uuid("user", F.col("seq"))).alias("user_id"), "requested_at",
    )


def admitted_users(registrations: DataFrame) -> DataFrame:
    """New ``users`` rows from accepted registrations, created at request time."""
    return registrations.where(F.col("status") == "ok").select(
        "user_id", "username", "display_name", F.col("requested_at").alias("created_at"))


def new_user_cache(registrations: DataFrame) -> DataFrame:
    """Zero features written for every new user at registration."""
    return admitted_users(registrations).select(
        "user_id", F.lit(0.0).alias("follow_count"), F.lit(0.0).alias("post_count"),
        F.lit(0.0).alias("avg_engagement"), F.col("created_at").alias("updated_at"))


def new_user_interests(registrations: DataFrame, seed: str = DEFAULT_CONFIG.cold_start_seed,
                       dim: int = DEFAULT_CONFIG.dim) -> DataFrame:
    """A reproducible cold-start interest vector for every new user."""
    return admitted_users(registrations).select(
        "user_id", seeded_uniform_vector("user_id", seed, dim).alias("vector"), F.col("created_at").alias("updated_at"))


def dedupe_log(requests: DataFrame, key: str = "seq") -> DataFrame:
    """One row per ``key``; repeated rows of one key are copies."""
    return requests.dropDuplicates([key])


def apply_follows(follows: DataFrame, users: DataFrame, actions: DataFrame) -> DataFrame:
    """Replay follow and unfollow calls in ``seq`` order against the edge set.

    A follow is 'self_follow', then 'unknown_user' (either end missing), then 'duplicate' when
    the edge exists at that point, else 'ok'. An unfollow is always 'ok'. Whether the edge
    exists before a call is the effect of the pair's last earlier effective call (a valid
    follow adds, an unfollow removes), or its presence in ``follows`` when there is none; a
    window over each edge's calls computes it for every call at once.
    """
    a = dedupe_log(actions.where(F.col("action").isin("follow", "unfollow"))).select(
        "seq", "action", F.col("user_id").alias("follower_id"), F.col("target_id").alias("followee_id"), "requested_at")
    ids = users.select("user_id").distinct()
    known_a = ids.select(F.col("user_id").alias("follower_id"), F.lit(True).alias("_kf"))
    known_b = ids.select(F.col("user_id").alias("followee_id"), F.lit(True).alias("_kt"))
    edges = follows.select("follower_id", "followee_id").distinct().withColumn("_initial", F.lit(True))
    a = a.join(known_a, "follower_id", "left").join(known_b, "followee_id", "left").join(
        edges, ["follower_id", "followee_id"], "left")
    is_follow = F.col("action") == "follow"
    self_follow = F.col("follower_id") == F.col("followee_id")
    unknown = F.col("_kf").isNull() | F.col("_kt").isNull()
    effect = F.when(~is_follow, F.lit(False)).when(~self_follow & ~unknown, F.lit(True))
    w = (Window.partitionBy("follower_id", "followee_id").orderBy("seq")
         .rowsBetween(Window.unboundedPreceding, -1))
    a = a.withColumn("_effect", effect).withColumn(
        "_before", F.coalesce(F.last("_effect", ignorenulls=True).over(w), F.col("_initial"), F.lit(False)))
    status = (F.when(~is_follow, F.lit("ok")).when(self_follow, F.lit("self_follow"))
              .when(unknown, F.lit("unknown_user")).when(F.col("_before"), F.lit("duplicate")).otherwise(F.lit("ok")))
    return a.select("seq", "action", "follower_id", "followee_id", status.alias("status"), "requested_at",
                    F.col("_effect").alias("effect"))


def follows_after(follows: DataFrame, applied: DataFrame) -> DataFrame:
    """The edge set after the replay: untouched edges keep their date; a re-created edge takes
    the time of the follow that created it."""
    touched = applied.where(F.col("effect").isNotNull())
    final = touched.groupBy("follower_id", "followee_id").agg(
        F.max_by("effect", "seq").alias("live"),
        F.max(F.when((F.col("action") == "follow") & (F.col("status") == "ok"), F.col("seq"))).alias("_last_ok"),
    )
    created = touched.where((F.col("action") == "follow") & (F.col("status") == "ok")).select(
        "follower_id", "followee_id", F.col("seq").alias("_last_ok"), F.col("requested_at").alias("_created"))
    final = final.join(created, ["follower_id", "followee_id", "_last_ok"], "left")
    current = follows.groupBy("follower_id", "followee_id").agg(F.min("created_at").alias("created_at"))
    base = current.join(final.select("follower_id", "followee_id", "live", "_created"),
                        ["follower_id", "followee_id"], "full")
    live = F.coalesce(F.col("live"), F.lit(True))
    return base.where(live & (F.col("created_at").isNotNull() | F.col("_created").isNotNull())).select(
        "follower_id", "followee_id", F.coalesce("_created", "created_at").alias("created_at"))


def apply_likes(likes: DataFrame, posts: DataFrame, actions: DataFrame) -> DataFrame:
    """Status per like call: 'unknown_post', 'duplicate' (already liked, or liked by an earlier
    call) or 'ok'. Likers are not checked against users."""
    a = dedupe_log(actions.where(F.col("action") == "like")).select(
        "seq", "user_id", F.col("target_id").alias("post_id"), "requested_at")
    known = posts.select("post_id").distinct().withColumn("_known", F.lit(True))
    liked = likes.select("user_id", "post_id").distinct().withColumn("_liked", F.lit(True))
    a = a.join(known, "post_id", "left").join(liked, ["user_id", "post_id"], "left")
    firsts = a.where(F.col("_known").isNotNull()).groupBy("user_id", "post_id").agg(F.min("seq").alias("_first_seq"))
    a = a.join(firsts, ["user_id", "post_id"], "left").withColumn(
        "_first", F.when(F.col("_known").isNotNull(), F.col("seq") == F.col("_first_seq")))
    status = (F.when(F.col("_known").isNull(), F.lit("unknown_post"))
              .when(F.col("_liked").isNotNull() | ~F.col("_first"), F.lit("duplicate")).otherwise(F.lit("ok")))
    return a.select("seq", "user_id", "post_id", status.alias("status"), "requested_at")


def raise_like_counts(posts: DataFrame, applied_likes: DataFrame) -> DataFrame:
    """Stored like counters raised by the accepted likes; nothing decrements them."""
    gained = (applied_likes.where(F.col("status") == "ok").groupBy("post_id")
              .agg(F.count(F.lit(1)).alias("_gained")))
    return posts.join(gained, "post_id", "left").withColumn(
        "like_count", (F.col("like_count") + F.coalesce("_gained", F.lit(0))).cast("long")).drop("_gained")


MEDIA_TYPES = ("image", "video")


def decoded_media(requests: DataFrame) -> DataFrame:
    """Media of requests whose base64 payload decodes, keyed by object key.

    Characters outside the base64 alphabet are discarded first; what remains must be correctly
    padded standard base64. Keys are ``image/<uuid>.jpg`` or ``video/<uuid>.mp4``.
    """
    payload, mtype = F.col("media_base64"), F.col("media_type")
    cleaned = clean_base64(payload)
    usable = (payload.isNotNull() & (payload != "") & mtype.isNotNull() & mtype.isin(*MEDIA_TYPES)
              & is_padded_base64(cleaned))
    m = requests.where(usable).withColumn("data", F.unbase64(clean_base64("media_base64")))
    ext = F.when(mtype == "image", F.lit(".jpg")).otherwise(F.lit(".mp4"))
    return m.select(
        "seq",
        F.concat(mtype, F.lit("/"), stable_uuid("media", F.col("seq")), ext).alias("media_key"),
        "media_type",
        F.when(mtype == "image", F.lit("image/jpeg")).otherwise(F.lit("video/mp4")).alias("content_type"),
        F.octet_length("data").cast("int").alias("n_bytes"),
        "data",
    )


def ingest_posts(users: DataFrame, requests: DataFrame) -> DataFrame:
    """Status per create-post request, and the post row for accepted ones.

    'invalid' when a media type is given and is not exactly 'image' or 'video'; else
    'unknown_author' when the author does not exist; else 'ok'. Media that fails to decode
    leaves the post without media but keeps its type.
    """
    mtype = F.col("media_type")
    known = users.select("user_id").distinct().withColumn("_known", F.lit(True))
    media = decoded_media(requests).select("seq", "media_key")
    r = requests.join(known, "user_id", "left").join(media, "seq", "left")
    status = (F.when(mtype.isNotNull() & ~mtype.isin(*MEDIA_TYPES), F.lit("invalid"))
              .when(F.col("_known").isNull(), F.lit("unknown_author")).otherwise(F.lit("ok")))
    ok = status == F.lit("ok")
    return r.select(
        "seq", status.alias("status"),
        F.when(ok, stable_uuid("post", F.col("seq"))).alias("post_id"),
        F.when(ok, F.col("media_key").isNotNull()).alias("has_media"),
        F.when(ok, code_points("content")).cast("int").alias("content_length"),
        "user_id", "content", F.when(ok, F.col("media_key")).alias("media_key"), "media_type", "requested_at",
    )


def accepted_posts(ingested: DataFrame) -> DataFrame:
    """New ``posts`` rows: like count 0, created at request time, media key or null."""
    return ingested.where(F.col("status") == "ok").select(
        "post_id", "user_id", "content", "media_key", "media_type", F.lit(0).alias("like_count"),
        F.col("requested_at").alias("created_at"))


def new_post_events(posts: DataFrame) -> DataFrame:
    """The new-post event of each post: JSON with post_id, user_id and content ('' for null)."""
    p = posts.select("post_id", "user_id", F.coalesce("content", F.lit("")).alias("content"))
    return p.withColumn("payload", F.to_json(F.struct("post_id", "user_id", "content")))


def decode_post_events(raw: DataFrame) -> DataFrame:
    """Row-wise decoding of landed new-post messages; adds ``post_id``, ``user_id``, ``content``
    and ``reason`` (null for a valid message).

    A payload is parsed strictly (truncated text fails); it must be a JSON object whose
    ``post_id`` and ``user_id`` are non-empty strings. ``content`` defaults to ''. Reasons are
    'null_payload', 'malformed', 'missing_post_id' and 'missing_user_id'.
    """
    v = F.try_parse_json("payload")
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))

    def text_field(name):
        typed = F.schema_of_variant(F.try_variant_get(v, f"$.{name}", "variant")) == F.lit("STRING")
        return F.when(typed, F.try_variant_get(v, f"$.{name}", "string"))

    j = raw.select("*", text_field("post_id").alias("post_id"), text_field("user_id").alias("user_id"),
                   F.coalesce(F.try_variant_get(v, "$.content", "string"), F.lit("")).alias("content"),
                   is_object.alias("_obj"))
    pid, uid = F.col("post_id"), F.col("user_id")
    reason = (F.when(F.col("payload").isNull(), F.lit("null_payload"))
              .when(~F.col("_obj"), F.lit("malformed"))
              .when(pid.isNull() | (pid == ""), F.lit("missing_post_id"))
              .when(uid.isNull() | (uid == ""), F.lit("missing_user_id")))
    return j.withColumn("reason", reason).drop("_obj")


EVENT_COLUMNS = ["msg_partition", "msg_offset", "msg_ts", "post_id", "user_id", "content"]


def valid_events(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNull()).select(*EVENT_COLUMNS)


def dead_letters(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("reason").isNotNull()).select("msg_partition", "msg_offset", "msg_ts", "payload", "reason")


def parse_post_events(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decode landed new-post messages into (valid events, dead letters).

    Copies of one (partition, offset) count once among the valid events.
    """
    decoded = decode_post_events(raw)
    return valid_events(decoded).dropDuplicates(["msg_partition", "msg_offset"]), dead_letters(decoded)


def keyed_load(df: DataFrame, required: list[str], key: list[str]) -> DataFrame:
    """Flags each row ``_rejected`` when a required column is null or its key occurs twice.

    Key counts come from an aggregate joined back on the key, so a key repeated many times is
    counted map-side rather than gathered in one window.
    """
    counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    any_null = F.lit(False)
    for c in required:
        any_null = any_null | F.col(c).isNull()
    flagged = df.join(counts, key, "left")
    return flagged.withColumn("_rejected", any_null | (F.coalesce("_n", F.lit(1)) > 1)).drop("_n")


ENTITY_KEYS = {
    "users": (["user_id", "username", "created_at"], ["user_id"]),
    "follows": (["follower_id", "followee_id", "created_at"], ["follower_id", "followee_id"]),
    "posts": (["post_id", "user_id", "like_count", "created_at"], ["post_id"]),
    "likes": (["user_id", "post_id", "created_at"], ["user_id", "post_id"]),
}


def follower_lists(users: DataFrame, follows: DataFrame) -> DataFrame:
    """Sorted distinct follower ids per user; an empty list for users nobody follows.

    Edges are deduplicated on the (followee, follower) pair first, which spreads even a
    heavily followed account over many tasks; only the final list of one user is built in
    one place, since it is one output value.
    """
    pairs = follows.select("followee_id", "follower_id").distinct()
    lists = pairs.groupBy(F.col("followee_id").alias("user_id")).agg(
        F.sort_array(F.collect_list("follower_id")).alias("followers"))
    out = users.select("user_id").join(lists, "user_id", "left")
    followers = F.coalesce("followers", F.array().cast("array<string>"))
    return out.select("user_id", followers.alias("followers"), F.size(followers).cast("long").alias("follower_count"))


def follower_pages(users: DataFrame, follows: DataFrame, page_size: int = 100) -> DataFrame:
    """Every user's distinct followers in ascending order, as numbered pages of ``page_size`` ids.

    Followers are numbered across tasks, so an account with millions of them is never in one place.
    A user nobody follows has one empty page.
    """
    pairs = follows.select(F.col("followee_id").alias("user_id"), "follower_id").distinct()
    counts = pairs.groupBy("user_id").agg(F.count("*").alias("follower_count"))
    pages = (positions_within(pairs, "user_id", [F.col("follower_id")], "position")
             .groupBy("user_id", F.ceil(F.col("position") / page_size).cast("int").alias("page"))
             .agg(F.sort_array(F.collect_list("follower_id")).alias("followers")))
    return (users.select("user_id").join(counts, "user_id", "left").join(pages, "user_id", "left")
            .select("user_id", F.coalesce("page", F.lit(1)).alias("page"),
                    F.coalesce("followers", F.array().cast("array<string>")).alias("followers"),
                    F.coalesce("follower_count", F.lit(0)).alias("follower_count")))


def store_differences(posts: DataFrame, likes: DataFrame, events: DataFrame, vectors: DataFrame) -> DataFrame:
    """Posts on which the system of record, the valid new-post messages and the vector store disagree.

    One row per post and issue. Each store is reduced to one row per post before they meet. Likes of
    posts that do not exist are ignored.
    """
    liked = likes.groupBy("post_id").agg(F.count("*").alias("n_likes"))
    stored = posts.select("post_id", "user_id", "like_count", "media_type", "media_key", F.lit(True).alias("in_posts")).join(
        liked, "post_id", "left")
    named = events.groupBy("post_id").agg(F.min("user_id").alias("first_author"), F.max("user_id").alias("last_author"))
    embedded = vectors.select("post_id", F.col("user_id").alias("vector_author"))
    both = stored.join(named, "post_id", "full").join(embedded, "post_id", "full")
    here, event, vector = (F.col(c).isNotNull() for c in ("in_posts", "first_author", "vector_author"))
    author = F.col("user_id")
    issues = {
        "no_event": here & ~event,
        "no_vector": here & ~vector,
        "event_author": here & event & ((F.col("first_author") != author) | (F.col("last_author") != author)),
        "vector_author": here & vector & (F.col("vector_author") != author),
        "like_count": here & (F.col("like_count") != F.coalesce("n_likes", F.lit(0))),
        "media_lost": here & F.col("media_type").isNotNull() & F.col("media_key").isNull(),
        "event_without_post": ~here & event,
        "vector_without_post": ~here & vector,
    }
    found = F.array_compact(F.array(*[F.when(condition, F.lit(name)) for name, condition in issues.items()]))
    return both.select("post_id", F.explode(found).alias("issue"))
