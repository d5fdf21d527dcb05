"""Sharding laws, and the flow against all ways to move bytes. All texts are made up for the test."""

import random
from itertools import product

import numpy as np
import pytest

from feedloom.llm import sharding
from feedloom.session import new_work_dir

DOCS = "doc_id long, text string, shard string, _block string"


@pytest.fixture(params=[1 << 25, 4000])
def block_bytes(request, monkeypatch):
    monkeypatch.setattr(sharding, "BLOCK_BYTES", request.param)


def rows():
    draw = random.Random(5)
    texts = [None, "", "é" * 3000, *("x " * draw.randrange(400) for _ in range(500)), *["A copy of one text. " * 9] * 300]
    return [(i, text, f"s{i}", "gone") for i, text in enumerate(texts)] + [(3, "again", "s", ""), (3, "again", "s", ""), (None, "no id", None, None)]


def placed(shards):
    found = sharding.placed_documents(shards, "doc_id", "text", sharding.document_bytes().alias("size")).collect()
    for shard in {row.shard for row in found}:
        assert sorted(row.slot for row in found if row.shard == shard) == list(range(sum(row.shard == shard for row in found)))
    return found


def test_shards_are_even_and_whole(spark, block_bytes):
    found = placed(sharding.evenly_sharded(spark.createDataFrame(rows(), DOCS), new_work_dir(spark, "test-shards"), 7))
    assert sorted((str(row.doc_id), row.text or "") for row in found) == sorted((str(i), text or "") for i, text, *_ in rows())
    assert all(row.size == len((row.text or "").encode()) + 16 for row in found)
    sums = np.bincount([row.shard for row in found], [row.size for row in found])
    assert len(sums) == 7 and sums.max() - sums.min() < 0.03 * sums.mean()


def test_growing_moves_only_what_it_must(spark, block_bytes):
    folder = new_work_dir(spark, "test-shards")
    five = sharding.evenly_sharded(spark.createDataFrame(rows(), DOCS), folder, 5)
    before = {(row.doc_id, row.text): row.shard for row in placed(five)}
    total = sum(row.size for row in placed(five))
    after = placed(sharding.resharded(five, f"{folder}/six", sharding.equal_capacities(total, 6)))
    moved = [row for row in after if row.shard != before[row.doc_id, row.text]]
    assert {row.shard for row in moved} == {5}
    assert abs(sum(row.size for row in moved) - total / 6) < 0.03 * total / 6


def test_flow_is_the_cheapest():
    draw = random.Random(1)
    for _ in range(60):
        sizes, room = [draw.randrange(5) for _ in range(3)], [draw.randrange(1, 6) for _ in range(3)]
        cost = np.array([[draw.randrange(4) for _ in range(3)] for _ in range(3)])
        if sum(sizes) > sum(room):
            with pytest.raises(ValueError):
                sharding.cheapest_transfers(sizes, room)
            continue
        flow = sharding.cheapest_transfers(sizes, room, cost)
        assert flow.sum(1).tolist() == sizes and (flow.sum(0) <= room).all() and (flow >= 0).all()
        splits = [[s for s in product(range(size + 1), repeat=3) if sum(s) == size] for size in sizes]
        every = (np.array(ways) for ways in product(*splits))
        assert (flow * cost).sum() == min((ways * cost).sum() for ways in every if (ways.sum(0) <= room).all())


def test_empty_table(spark):
    shards = sharding.evenly_sharded(spark.createDataFrame([], DOCS), new_work_dir(spark, "test-shards"), 3)
    assert sharding.placed_documents(shards, "doc_id").count() == 0
