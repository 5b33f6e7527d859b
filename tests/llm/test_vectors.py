"""Vector search and clustering against brute force, on invented vectors with ties and odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from orderlens.llm import centroids, vector_search
from orderlens.llm.vectors import scaled


@pytest.fixture(scope="module")
def vectors() -> np.ndarray:
    rng = np.random.default_rng(5)
    centres = rng.integers(-20, 20, (6, 8))
    found = centres[rng.integers(0, 6, 900)] + rng.integers(-3, 4, (900, 8))
    found[100:250] = found[100]  # a large group of copies
    return found


def frame(spark, rows):
    return spark.createDataFrame([(i, [int(x) for x in v]) for i, v in rows], "vec_id long, vector array<long>")


@pytest.mark.parametrize("cells", [2, 16, 256])
def test_search_equals_brute_force(spark, vectors, cells):
    table = frame(spark, enumerate(vectors))
    asked = table.where("vec_id % 7 = 0")
    found: dict[int, list] = {}
    for r in vector_search.top_k(table.repartition(5), asked, 9, cells).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert set(found) == set(range(0, 900, 7))
    for query, got in found.items():
        scores = sorted((-int(vectors[query] @ v), i) for i, v in enumerate(vectors) if i != query)[:9]
        assert got == [(n + 1, i, -s) for n, (s, i) in enumerate(scores)]


def test_search_of_odd_tables(spark):
    few = frame(spark, [(1, [1, 2]), (2, [3]), (2, [3]), (3, [-1, 5, 1])])
    got = [tuple(r) for r in vector_search.top_k(few, few.where("vec_id = 1")).collect()]
    assert sorted(got) == [(1, 1, 3, 9), (1, 2, 2, 3)]
    assert vector_search.top_k(few.limit(0), few).count() == 0 == vector_search.top_k(few, few.limit(0)).count()
    rows = [(1, [0.5, -0.01]), (2, None), (3, [None, 1.0]), (4, [float("nan"), 1.0]), (5, [float("-inf"), 1.0]), (6, [])]
    odd = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, vector string")
    assert sorted(map(tuple, scaled(odd, 64).collect())) == [(1, [32, -1]), (6, [])]


def test_threshold_walk_equals_brute_force(vectors):
    rng = np.random.default_rng(6)
    for chosen in (vectors[:1], vectors[rng.integers(0, 900, 30)], rng.integers(-9, 9, (50, 8))):
        all_distances = ((vectors[:, None] - chosen) ** 2).sum(axis=2)
        number, distance = centroids.SortedCentroids(chosen).nearest(vectors)
        assert (number == all_distances.argmin(axis=1)).all() and (distance == all_distances.min(axis=1)).all()


def test_clusters_equal_brute_force(spark, vectors):
    first = np.concatenate([vectors[[0, 300, 301, 500]], np.full((1, 8), 999)])  # nothing is near the last one
    want = first.copy()
    for _ in range(3):
        nearest = ((vectors[:, None] - want) ** 2).sum(axis=2).argmin(axis=1)
        want = np.array([np.floor(vectors[nearest == c].mean(axis=0)) if (nearest == c).any() else w for c, w in enumerate(want)], np.int64)
    table = frame(spark, enumerate(vectors)).selectExpr("*", "'x' as cluster")
    rows, found = centroids.cluster(table.repartition(4), first, 3)
    assert (found == want).all()
    distances = ((vectors[:, None] - want) ** 2).sum(axis=2)
    assert {r.vec_id: (r.cluster, r.distance) for r in rows.collect()} == {
        i: (int(d.argmin()), int(d.min())) for i, d in enumerate(distances)}
    rows, found = centroids.cluster(table.limit(0), first, 1)
    assert rows.count() == 0 and (found == first).all()
