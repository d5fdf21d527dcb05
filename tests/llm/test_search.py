"""Ranked search against plain scoring of every pair. All texts are made up for the test."""

import math
import random
import re

import pytest

from feedloom.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS, ITEMS = "doc_id long, text string, item_id string, score string", "item_id long, text string, doc_id string"


def split(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(docs, items, top):
    bags = [(doc_id, split(text)) for doc_id, text, *_ in docs]
    n_docs, total = sum(bool(words) for _, words in bags), sum(len(words) for _, words in bags)
    found = []
    for item_id, text, _ in items:
        scores = []
        for doc_id, words in bags:
            score = 0
            for term in set(split(text)) & set(words):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(term in other for _, other in bags) + 1)))
                tf, m = words.count(term), 50 + 50 * len(words) * n_docs // total
                score += weight * (10**9 * tf // (1000 * tf + 20 * m))
            scores.append((-score, math.inf if doc_id is None else doc_id))
        best = [pair for pair in sorted(scores) if pair[0]][:top]
        found += [(item_id, rank, None if doc_id == math.inf else doc_id, -score) for rank, (score, doc_id) in enumerate(best, 1)]
    return sorted(found, key=str)


@pytest.mark.parametrize("cells", [4_000_000, 60])
def test_ranks_match_plain_scoring(spark, monkeypatch, cells):
    monkeypatch.setattr(search, "MOST_CELLS", cells)
    draw = random.Random(3)
    words = ["The", "the", "Übung", "ÜBUNG", "x_y", "a1", "1", " z", "don't", "漢字", *(f"w{i}" for i in range(30))]
    text = lambda n: draw.choice(" ,\n").join(draw.choice(words) for _ in range(n))
    docs = [(i, text(draw.randrange(1, 60)), "", "") for i in range(150)] + [(None, text(5), "", ""), (900, None, "", ""), (901, " .!", "", "")]
    docs += [(i, docs[7][1], "", "") for i in range(1000, 1040)] + [docs[3], docs[3]]
    items = [(i, text(8), "") for i in range(6)] + [(5, "w1", ""), (None, "w2 w3", ""), (7, None, ""), (8, "nowhere", "")]
    found = search.ranked_documents(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS), 12)
    assert sorted(map(tuple, found.collect()), key=str) == expected(docs, items, 12)


def test_empty_tables_rank_nothing(spark):
    none, one = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, "word", "", "")], DOCS)
    queries = spark.createDataFrame([(1, "word", "")], ITEMS)
    assert search.ranked_documents(none, queries).count() == 0
    assert search.ranked_documents(one, queries.limit(0)).count() == 0
    assert search.ranked_documents(one, queries).count() == 1
