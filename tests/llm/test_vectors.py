"""The vector join against all pairs, on made-up vectors with copies, near copies and unusable ones."""

import numpy as np

from feedloom.llm import vectors


def test_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "LEAF", 16)
    draw = np.random.default_rng(3)
    base = draw.normal(size=(40, 12))
    rows = [(i, (base[draw.integers(40)] + draw.normal(0, draw.choice([0, 0.1, 0.25]), 12)).tolist(), int(draw.integers(3))) for i in range(300)]
    rows += [(300, None, 1), (301, [0.0] * 12, 1), (302, [float("nan")] * 12, 1), (303, [None] * 12, 1), (304, rows[0][1], None),
             (305, [1.0, 2.0], 1), (306, [2.0, 4.0], 1)]
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, label in rows if label is not None and i not in range(300, 304)}
    label = {i: k for i, _, k in rows}
    links = {i: {j for j in unit if i != j and i in unit and label[i] == label[j] and len(unit[i]) == len(unit[j])
                 and unit[i] @ unit[j] >= 0.93} for i, *_ in rows}
    least = {}
    for i, *_ in rows:
        seen, wait = {i}, [i]
        while wait:
            wait += (new := links[wait.pop()] - seen)
            seen |= new
        least[i] = min(seen)
    found = vectors.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found} == {i: (len(links[i]), least[i], i == least[i]) for i in label}
    assert sum(map(len, links.values())) > 100


def test_vectors_without_ids_keep_one_of_each_group(spark):
    rows = [(9, [1.0, 0.0, 0.0], 1), (None, [1.0, 0.1, 0.0], 1), (5, [1.0, 0.2, 0.0], 1), (None, [0.0, 0.0, 1.0], 1),
            (None, [0.0, 0.0, 1.0], 1), (None, [0.0, 0.1, 1.0], 1), (None, [0.0, 1.0, 0.0], 1), (None, None, 1)]
    found = vectors.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [
        (9, 2, 5, False), (None, 2, 5, False), (5, 2, 5, True), (None, 2, None, True), (None, 2, None, False), (None, 2, None, False),
        (None, 0, None, True), (None, 0, None, True)]))
