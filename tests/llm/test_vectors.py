"""Embedding groups against all pairs."""

import math

import numpy as np

from faultline.llm import vector_join


def test_groups_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_join, "BLOCK_VECTORS", 16)
    pick = np.random.default_rng(6)
    centres = pick.normal(size=(12, 8))
    vectors = [(centres[at % 12] + 0.25 * pick.normal(size=8)).astype(np.float32).tolist() for at in range(150)]
    vectors[20], vectors[21] = vectors[3], [2 * x for x in vectors[3]]
    rows = [(at, vector) for at, vector in enumerate(vectors)]
    unit = np.array(vectors, np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    group = np.arange(150)
    for _ in range(150):
        group = np.array([group[linked[at]].min() for at in range(150)])
    expected = {(at, int(linked[at].sum()) - 1, int(group[at])) for at in range(150)}
    odd = [(200, None), (201, [0.0] * 8), (202, [1.0] * 7 + [None]), (203, [math.inf] * 8), (204, [math.nan] * 8), (205, [1.0])]
    short = [(300, [1.0, 2.0]), (301, [1.0, 2.1]), (302, [2.0, 4.0]), (303, [-1.0, 2.0])]
    table = spark.createDataFrame(rows + odd + short, "vec_id long, embedding array<float>").repartition(4)
    found = {(x.vec_id, x.n_links, x.component_id) for x in vector_join.near_duplicate_vectors(table).collect()}
    assert found == expected | {(at, 0, at) for at, _ in odd} \
        | {(300, 2, 300), (301, 2, 300), (302, 2, 300), (303, 0, 303)}
    assert vector_join.near_duplicate_vectors(table.limit(0)).count() == 0
