"""Streaming fan-out over a follow graph that changes while the stream runs.

Messages, stored follows and follow calls are read as one stream with one checkpoint. A micro-batch first
adds its follow changes to a log, then delivers its messages by the whole log. What a batch holds is
fixed by the checkpoint, so a batch that is run again after a failure delivers the same.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, functions as F

from feedloom.config import DEFAULT_CONFIG
from feedloom.operators import follow_history as fh
from feedloom.operators import ingest as ig
from feedloom.sources.change_log import ChangeLog
from feedloom.streaming.jobs import _batch_path, new_messages


def follow_log(folder: str) -> ChangeLog:
    """All follow changes that landed, cut by author, so that a batch reads the graph of those who post in it."""
    return ChangeLog(folder, fh.CHANGES, "author_id", lambda rows: rows.select(*fh.CHANGE_COLUMNS).distinct())


def start_live_fan_out(events: DataFrame, follows: DataFrame, actions: DataFrame, users: Callable[[], DataFrame], out: str,
                       checkpoint: str, cap: int = DEFAULT_CONFIG.celebrity_cap, trigger: dict | None = None):
    """Append one delivery per message and follower that its author has at the message's time.

    ``events``, ``follows`` and ``actions`` are streams; ``users`` reads the users anew for every batch.
    A follow or unfollow counts for all messages that land with it or after it, and leaves earlier deliveries
    alone. Invalid messages go to ``out/dead_letters``, deliveries to ``out/deliveries``.
    """
    messages = ig.decode_post_events(events)
    landed = messages.select(F.struct("*").alias("message"))
    for changes in (fh.stored_follows(follows), fh.called_changes(actions)):
        landed = landed.unionByName(changes.select(F.struct("*").alias("change")), allowMissingColumns=True)

    log = follow_log(f"{out}/graph")

    def write(batch: DataFrame, batch_id: int) -> None:
        changes = batch.where("change IS NOT NULL").select("change.*")
        log.add(fh.between_known_users(changes, users()), batch_id)
        messages = new_messages(batch.where("message IS NOT NULL").select("message.*"), f"{out}/offsets", batch_id)
        ig.dead_letters(messages).write.mode("overwrite").parquet(_batch_path(f"{out}/dead_letters", batch_id))
        valid = ig.valid_events(messages)
        slices = [row[0] for row in valid.select(log.slice_of("user_id")).distinct().collect()]
        graph = log.read(batch.sparkSession, batch_id).where(F.col("slice").isin(slices))
        fh.deliver_to_followers(valid, graph, cap).write.mode("overwrite").parquet(_batch_path(f"{out}/deliveries", batch_id))
        messages.unpersist()

    writer = landed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
