"""Nearest vectors against a comparison of all pairs."""

import numpy as np
import pytest

from inspectra.llm.nearest_vectors import nearest_vectors

SCHEMA = "vec_id long, embedding array<double>, score string"


def plain_neighbours(rows, query_ids, k):
    ids, points = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    found = {}
    for q in query_ids:
        distances = np.sqrt(((points - points[ids == q][0]) ** 2).sum(axis=1))
        order = [j for j in np.lexsort((ids, distances)) if ids[j] != q][:k]
        found[q] = [(int(ids[j]), float(distances[j])) for j in order]
    return found


def ranked(df):
    found = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(found[r.query_id])
    return found


def test_recall_on_clustered_vectors_with_one_very_common(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 24))
    points = centres[rng.integers(0, 12, 3000)] + rng.normal(size=(3000, 24)) * 0.4
    points[rng.permutation(3000)[:1000]] = points[0]
    rows = [(k, v.tolist(), "x") for k, v in enumerate(points)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = ranked(nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"), shard_rows=1500))
    want = plain_neighbours(rows, range(0, 3000, 20), 10)
    assert found.keys() == want.keys()
    recall = np.mean([len(set(found[q]) & set(want[q])) / 10 for q in want])
    assert recall > 0.95
    assert found[0] == want[0] and {s for _, s in found[0]} == {0.0}


def test_few_vectors_come_back_whole(spark):
    odd = [None, [], [0.0, 0.0], [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0]]
    good = [[1.0, 2.0], [1.0, 2.0], [3.0, 1.0], [-1.0, 1e200], [3.0, -1.0]]
    rows = [(k, v, "x") for k, v in enumerate(good + odd)] + [(None, [1.0, 1.0], "x"), (2, good[2], "x"), (50, [1.0, 2.0, 3.0], "x")]
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = ranked(nearest_vectors(vectors, vectors))
    want = plain_neighbours([(k, v) for k, v in enumerate(good)], range(5), 10)
    assert {q: [v for v, _ in near] for q, near in found.items()} == {q: [v for v, _ in near] for q, near in want.items()}
    assert nearest_vectors(vectors.limit(0), vectors).count() == 0
    assert nearest_vectors(vectors, vectors.limit(0)).count() == 0
