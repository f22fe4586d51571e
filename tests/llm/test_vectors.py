import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from powerloom.llm import centroid_clusters, hard_negatives, near_vectors

NAN, INF = float("nan"), float("inf")
COLUMNS = "vec_id long, embedding array<float>, label int, root long, cluster int, score double, n_links int"


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors: loose ones, groups of near copies and of exact ones, one group with distant members, and what can't be compared."""
    r = np.random.default_rng(5)
    x = r.normal(size=(700, 64))
    x[100:160] = x[100] + 0.1 * r.normal(size=(60, 64))
    x[200:203] = x[200]
    x[300:400] = x[300] + 0.22 * r.normal(size=(100, 64))
    x[500] = 7 * x[501]
    x /= np.linalg.norm(x, axis=1)[:, None]
    rows = [(i, v.astype(np.float32).tolist(), int(i % 4)) for i, v in enumerate(x)]
    rows[10] = (10, None, 1)
    rows[11] = (11, [0.0] * 64, 1)
    rows[12] = (12, [NAN] + [0.1] * 63, 1)
    rows[13] = (13, [None] + [0.1] * 63, 1)
    rows[14] = (14, [INF] + [0.1] * 63, 1)
    rows[15] = (15, [], 1)
    rows[16] = (16, [1.0, 2.0], 1)
    rows[17] = (17, [3.0, 6.0], 1)
    rows[600] = (600, rows[600][1], None)
    rows[601] = (601, [3e38] * 64, 2)
    return [*rows, rows[20], (None, rows[21][1], 1)]


@pytest.fixture(scope="module")
def table(spark, vectors):
    return spark.createDataFrame([(*row, 1, 1, 1.0, 1) for row in vectors], COLUMNS).repartition(3).cache()


def usable(vector, length=None):
    return vector is not None and None not in vector and np.isfinite(vector).all() and (length is None or len(vector) == length)


def test_near_vectors_equal_all_pairs(table, vectors):
    named = {i: np.array(v, float) for i, v, _ in vectors if i is not None and usable(v) and any(v)}
    linked = {i: {j for j, w in named.items() if i != j and len(v) == len(w) and np.dot(v, w) >= 0.95 * np.linalg.norm(v) * np.linalg.norm(w)} for i, v in named.items()}

    def reach(i):
        seen, new = {i}, [i]
        while new:
            new = [j for k in new for j in linked.get(k, ()) if j not in seen and not seen.add(j)]
        return min(seen)

    got = near_vectors.near_vectors(table).collect()
    assert len(got) == len(vectors)
    assert {(r.vec_id, r.n_links, r.component_id, r.kept) for r in got if r.vec_id is not None} == \
        {(i, len(linked.get(i, ())), reach(i), reach(i) == i) for i, _, _ in vectors if i is not None}
    assert [(r.n_links, r.component_id, r.kept) for r in got if r.vec_id is None] == [(0, None, True)]


def test_windows_reach_into_the_next_task_and_groups_are_sliced(table, vectors, monkeypatch):
    # Values of module variables travel with the functions.
    whole = {tuple(r) for r in near_vectors.near_vectors(table).collect()}
    monkeypatch.setattr(near_vectors, "SLICE", 16)
    monkeypatch.setattr(near_vectors, "WINDOW", 64)
    assert {tuple(r) for r in near_vectors.near_vectors(table).collect()} == whole


def test_products_are_exact():
    r = np.random.default_rng(1)
    for largest, width in ((3, 5), (300, 64), (20_000, 200)):
        a, b = r.integers(-largest, largest, (30, width)), r.integers(-largest, largest, (40, width))
        assert (hard_negatives.exact_products(a, b) == a @ b.T).all()


def test_equal_scores_are_ordered_by_id(spark):
    rows = [(i, [1.0, 0.0] if i < 9 else [0.5, 0.0], 0 if i < 9 else 1) for i in range(60)]
    got = hard_negatives.hard_negatives(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(7), F.col("vec_id") == 0).collect()
    assert sorted((r.positive_id, r.rank, r.negative_id) for r in got) == [(p, k + 1, 9 + k) for p in range(1, 6) for k in range(10)]


def test_bounds_never_exceed_distances():
    r = np.random.default_rng(2)
    x, centroids = r.integers(-40, 40, (500, 3)), r.integers(-40, 40, (12, 3))
    pivots = centroids[:8]
    bounds = centroid_clusters.lower_bounds(centroid_clusters.pivot_distances(x, pivots), pivots, centroids)
    true = np.stack([centroid_clusters.squared_distances(x, c) for c in centroids], axis=1)
    assert (bounds <= true).all() and (bounds > 0.5 * true).mean() > 0.5


def test_vector_jobs_take_empty_and_tiny_tables(spark, table):
    empty = table.where("false")
    assert near_vectors.near_vectors(empty).count() == 0
    assert hard_negatives.hard_negatives(empty, F.col("vec_id") == 0).count() == 0
    assert centroid_clusters.cluster_vectors(empty)[0].count() == 0
    assert centroid_clusters.cluster_vectors(table.where("vec_id IN (30, 31, 32)"))[0].count() == 3
