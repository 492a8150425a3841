"""Nearest vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from motorlot.llm import vector_forest

SCHEMA = "vec_id long, embedding array<double>, id string, score string, shard string"


def _nearest(spark, rows, k=5, every=10):
    frame = spark.createDataFrame([(i, v, "", "", "") for i, v in rows], SCHEMA)
    found = {}
    for r in vector_forest.nearest_vectors(frame, F.col("vec_id") % every == 0, k).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    return found


def _exact(vectors: np.ndarray, query: int) -> np.ndarray:
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    scores = np.round(unit @ unit[query], 12)
    scores[query] = -9
    return np.lexsort((np.arange(len(vectors)), -scores))


def test_most_neighbours_are_found(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((40, 32))
    loose = rng.standard_normal((6000, 32))
    vectors = np.vstack([loose, centres[rng.integers(0, 40, 4000)] + 0.3 * rng.standard_normal((4000, 32))])
    found = _nearest(spark, [(k, v.tolist()) for k, v in enumerate(vectors)], every=50)
    hits = [len(set(_exact(vectors, q)[:5]) & {i for i, _ in near}) for q, near in found.items()]
    assert len(found) == 200 and sum(hits) >= 0.9 * 5 * len(found)
    for q, near in found.items():
        for i, score in near:
            assert abs(score - vectors[i] @ vectors[q] / np.linalg.norm(vectors[i]) / np.linalg.norm(vectors[q])) < 1e-12


def test_ties_go_to_smaller_ids_in_large_groups_of_copies(spark):
    rows = [(k, [1.0, 2.0, 3.0]) for k in range(3000)] + [(3000, [3.0, -1.0, 0.0])]
    found = _nearest(spark, rows, every=1500)
    assert [i for i, _ in found[0]] == [1, 2, 3, 4, 5] and [i for i, _ in found[1500]] == [0, 1, 2, 3, 4]
    assert [i for i, _ in found[3000]] == [0, 1, 2, 3, 4]


def test_odd_vectors_take_no_part(spark):
    odd = [(10, None), (20, []), (30, [0.0, 0.0]), (40, [1.0, None]), (50, [1.0, float("nan")]), (60, [float("inf"), 1.0]), (None, [1.0, 1.0])]
    rows = [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (1, [1.0, 1.0]), (2, [-1.0, 0.0]), (3, [1.0, 0.0, 0.0]), *odd]
    found = _nearest(spark, rows)
    assert list(found) == [0] and [i for i, _ in found[0]] == [1, 2]
    repeated = _nearest(spark, [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (5, [1.0, 0.5])])
    assert {q: [i for i, _ in near] for q, near in repeated.items()} == {0: [5]}
    assert _nearest(spark, []) == {} and _nearest(spark, [(0, [1.0])]) == {}
