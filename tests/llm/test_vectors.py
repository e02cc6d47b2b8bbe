"""Clustering and coding of vectors against plain versions of the same work, on vectors made up for the tests."""

import hashlib
import math

import numpy as np
import pytest

from ledgerflow.llm import clusters, codes

ROWS = "vec_id long, embedding array<float>, label int, vector string, cluster string"


@pytest.fixture(scope="module")
def odd(spark):
    """Vectors in groups, repeated ones, unusable ones, and columns whose names the operators use too."""
    pick = np.random.default_rng(4)
    made = np.repeat(pick.normal(size=(12, 8)), 40, axis=0) + pick.normal(size=(480, 8)) * 0.2
    rows = [(i, v.astype(np.float32).tolist(), i % 5 or None) for i, v in enumerate(made)]
    rows += [(1000 + i, rows[0][1], 1) for i in range(60)]
    bad = [None, [], [1.0] * 7, [None] + [1.0] * 7, [math.nan] * 8, [math.inf] * 8, [1e30] * 8]
    rows += [(2000 + i, v, 1) for i, v in enumerate(bad)]
    return spark.createDataFrame([(*r, "x", "y") for r in rows], ROWS).repartition(5)


def whole(rows):
    usable = [r for r in rows.collect() if r.vec_id < 2000]
    usable.sort(key=lambda r: r.vec_id)
    return [r.vec_id for r in usable], [[math.floor(256 * x) for x in r.embedding] for r in usable], [r.label for r in usable]


def first_nearest(vector, entries):
    return min((sum((a - b) ** 2 for a, b in zip(vector, entry)), k) for k, entry in enumerate(entries))


def means(vectors, places, entries):
    out = []
    for k, entry in enumerate(entries):
        own = [v for v, place in zip(vectors, places) if place == k]
        out.append([sum(column) // len(own) for column in zip(*own)] if own else entry)
    return out


def test_clusters_equal_plain_k_means(odd):
    ids, vectors, _ = whole(odd)
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"2:{ids[i]}".encode()).hexdigest())
    centroids = [vectors[i] for i in order[:30]]
    for _ in range(4):
        centroids = means(vectors, [first_nearest(v, centroids)[1] for v in vectors], centroids)
    found, last = clusters.cluster_vectors(odd, dims=8, clusters=30, rounds=4)
    want = {i: first_nearest(v, centroids)[::-1] for i, v in zip(ids, vectors)}
    assert last.tolist() == centroids
    assert {r.vec_id: (r.cluster, r.distance) for r in found.collect()} == want


def test_clusters_of_few_and_no_vectors(odd):
    found, centroids = clusters.cluster_vectors(odd.where("vec_id in (3, 2001)"), dims=8)
    assert [(r.vec_id, r.cluster, r.distance) for r in found.collect()] == [(3, 0, 0)] and len(centroids) == 1
    assert clusters.cluster_vectors(odd.limit(0), dims=8)[0].count() == 0


def test_bounds_never_change_the_assignment():
    """Many rounds of a search that keeps its bounds give what comparing all centroids gives, ties included."""
    pick = np.random.default_rng(1)
    vectors, centroids = pick.integers(-3, 4, (3000, 3)), pick.integers(-3, 4, (25, 3))
    first, second = np.zeros(3000, int), np.ones(3000, int)
    upper, lower = np.full(3000, np.inf), np.zeros(3000)
    for _ in range(12):
        clusters.Neighbours(centroids).assign(vectors, first, second, upper, lower)
        away = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
        assert (first == away.argmin(axis=1)).all()
        after = centroids + pick.integers(-1, 2, centroids.shape)
        moved = np.sqrt(((after - centroids) ** 2).sum(axis=1))
        upper, lower, centroids = upper + moved[first], lower - moved.max(), after


def test_codes_equal_plain_search(odd):
    ids, vectors, labels = whole(odd)
    parts = [[v[2 * k:2 * k + 2] for v in vectors] for k in range(4)]
    books = [part[:10] for part in parts]
    for _ in range(2):
        books = [means(part, [first_nearest(v, book)[1] for v in part], book) for part, book in zip(parts, books)]
    found, last = codes.compress_vectors(odd, "label", dims=8, parts=4, entries=10)
    best = [[first_nearest(part[i], book) for part, book in zip(parts, books)] for i in range(len(ids))]
    want = {i: (label, "".join(f"{k:02x}" for _, k in b), sum(d for d, _ in b)) for i, label, b in zip(ids, labels, best)}
    assert last.tolist() == books
    assert {r.vec_id: (r.label, r.code, r.error) for r in found.collect()} == want
    assert codes.compress_vectors(odd.limit(0), dims=8, parts=4)[0].count() == 0


def test_products_of_large_integers_are_exact():
    pick = np.random.default_rng(2)
    a, b = pick.integers(-2**29, 2**29, (40, 7)), pick.integers(-2**29, 2**29, (30, 7))
    assert (codes.exact_products(a, b) == np.array([[sum(int(x) * int(y) for x, y in zip(r, s)) for s in b] for r in a])).all()
