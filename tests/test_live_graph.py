"""Fan-out over a changing follow graph. All people, posts and times are made up for the tests."""

import json
import random
from dataclasses import replace
from datetime import datetime, timedelta, timezone

import pytest

from feedloom.operators import follow_history as fh

START = datetime(2026, 1, 1, tzinfo=timezone.utc)


def at(minute: int) -> datetime:
    return START + timedelta(minutes=minute)


def test_deliveries_match_a_replay_of_all_changes(spark):
    draw = random.Random(2)
    people = [f"p{i}" for i in range(7)]
    changes = [(draw.choice(people), draw.choice(people), at(draw.randrange(30)), seq if draw.random() < 0.6 else -1, draw.random() < 0.7)
               for seq in range(250)]
    changes = [change if change[3] >= 0 else (*change[:4], True) for change in changes]
    messages = [(f"m{i}", draw.choice(people), at(draw.randrange(30))) for i in range(60)]
    expected = []
    for post_id, author, moment in messages:
        live = {}
        for _, viewer, _, _, follows in sorted((c for c in changes if c[0] == author and c[2] <= moment), key=lambda c: c[2:4]):
            live[viewer] = follows
        followers = [viewer for viewer, follows in live.items() if follows]
        expected += [(viewer, post_id, author) for viewer in followers if len(followers) < 5]
    got = fh.deliver_to_followers(spark.createDataFrame(messages, "post_id string, user_id string, msg_ts timestamp"),
                                  spark.createDataFrame(changes + changes[:20], fh.CHANGES), cap=5)
    assert sorted((row.viewer_id, row.post_id, row.author_id) for row in got.collect()) == sorted(expected)
