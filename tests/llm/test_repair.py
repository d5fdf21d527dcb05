"""Conversation repair against a search over all edits. All turns are made up for the test."""

import random
import re
from heapq import heappop, heappush

from feedloom.llm import repair

TURNS = "conv_id long, turn long, role string, text string, edits string"
SOUND = re.compile("(s?(ua)+)?")


def searched(turns: list[tuple[str, str]]) -> tuple[int, str, list]:
    """The cheapest, then ASCII-least edits, found by trying edits in that order."""
    queue, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, at, initials, out = heappop(queue)
        if at == len(turns) and SOUND.fullmatch(initials):
            return cost, edits, list(out)
        # What follows depends on the turns left, whether any turn stands, and the last speaker alone.
        if (at, initials[-1:]) in seen:
            continue
        seen.add((at, initials[-1:]))
        options = [(3, "I", at, role, "") for role in ("user", "assistant")]
        if at < len(turns):
            role, text = turns[at]
            options.append((4, "D", at + 1, None, None))
            if text.strip() and turns[at] not in turns[:at]:
                cut = 3 * (text.strip()[-1] not in ".!?")
                options += [(cut, "K", at + 1, role, text), *((3 + cut, "R", at + 1, r, text) for r in ("user", "assistant"))]
        for more, edit, then, role, text in options:
            new = initials if role is None else initials + (role[:1] or "-")
            if re.fullmatch("s?(ua)*u?", new):
                heappush(queue, (cost + more, edits + edit, then, new, out if role is None else (*out, (role, text))))


def drawn(draw: random.Random) -> list[tuple[str, str]]:
    roles, texts = ["user", "assistant", "user", "assistant", "system", "tool", ""], ["One.", "Two!", "Three", " \t", "", "Ünï? \n", "Six"]
    return [(draw.choice(roles), draw.choice(texts) + (str(draw.random())[2:6] + "." if draw.random() < 0.5 else ""))
            for _ in range(draw.randrange(1, 12))]


def test_edits_match_a_search(spark):
    draw = random.Random(4)
    chats = {i: drawn(draw) for i in range(150)}
    rows = [(i, 2 * turn if turn else None, role or None, text or None, "kept apart") for i, turns in chats.items()
            for turn, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    table = spark.createDataFrame(rows, TURNS)
    reports = repair.conversation_reports(table)
    found = {row.conv_id: row for row in reports.collect()}
    edited = {}
    for row in repair.edited_turns(table, reports).collect():
        edited.setdefault(row.conv_id, []).append((row.position, row.edit, row.role, row.text))
    assert found.keys() == chats.keys()
    for i, turns in chats.items():
        cost, edits, out = searched(turns)
        assert (found[i].cost, found[i].edits) == (cost, edits)
        assert [row[2:] for row in sorted(edited[i]) if row[1] != "D"] == out
        initials = [role[:1] for role, _ in turns]
        assert found[i].illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert found[i].blank == sum(not text.strip() for _, text in turns)
        assert found[i].duplicate == sum(bool(turn[1].strip()) and turn in turns[:at] for at, turn in enumerate(turns))
        assert found[i].gaps == max(0, len(turns) - 2)


def test_long_conversation_costs_its_faults():
    sound = bytes([3, 6] * 50_000)
    assert repair.cheapest_edits(sound) == (0, "K" * 100_000)
    assert repair.cheapest_edits(sound + bytes([5]) + sound) == (4, "K" * 100_000 + "D" + "K" * 100_000)
    assert repair.cheapest_edits(b"") == (0, "")


def test_ties_nulls_and_empty_tables(spark):
    rows = [(None, None, "user", "Same."), (None, None, "user", "Same."), (1, 5, None, None), (1, 5, "user", "Ask?"), (1, 5, "assistant", "So.")]
    found = {row.conv_id: row for row in repair.conversation_reports(spark.createDataFrame(rows, TURNS.rsplit(",", 1)[0])).collect()}
    assert (found[None].duplicate, found[None].edits, found[None].cost, found[None].gaps) == (1, "KDI", 7, 0)
    assert (found[1].blank, found[1].n_turns, found[1].gaps) == (1, 3, 0)
    assert repair.conversation_reports(spark.createDataFrame([], TURNS)).count() == 0
