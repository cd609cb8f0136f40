"""Clusters and whitening against plain computations on small vectors."""

import hashlib
import math

import numpy as np
import pytest

from starmart.llm import clusters, whitening

SCHEMA = "vec_id long, embedding array<float>, VEC_ID string, cluster int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "other", 9) for i, v in vectors], SCHEMA)


def some_vectors(n=400, width=6, seed=5):
    random = np.random.default_rng(seed)
    centres = random.normal(size=(5, width))
    rows = [(i, (centres[i % 5] + random.normal(size=width) / 4).astype(np.float32).tolist()) for i in range(n)]
    rows += [(n + i, rows[0][1]) for i in range(40)]  # copies
    rows += [(3, rows[3][1])]  # a repeated row
    return rows


ODD = [(900, None), (901, [0.1, None, 0.2, 0.3, 0.4, 0.5]), (902, [math.nan] * 6), (903, [math.inf] * 6), (904, []), (905, [1.0]),
       (None, [0.1] * 6)]


def plain_clusters(rows, k, rounds):
    points = [(i, [math.floor(1024 * float(np.float32(x))) for x in v]) for i, v in rows]
    first = sorted(points, key=lambda p: (hashlib.sha256(f"3:{p[0]}".encode()).hexdigest(), p[1]))[:k]
    centres = [p[1] for p in first]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centres))

    for _ in range(rounds):
        found = [nearest(v)[1] for _, v in points]
        for n in range(len(centres)):
            own = [v for (_, v), f in zip(points, found, strict=True) if f == n]
            if own:
                centres[n] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    return sorted((i, *reversed(nearest(v))) for i, v in points), centres


@pytest.mark.parametrize(("k", "rounds"), [(8, 10), (23, 3), (1, 2)])
def test_clusters_equal_plain_rounds(spark, k, rounds):
    rows = some_vectors()
    assigned, kept = clusters.cluster_vectors(table(spark, rows + ODD), k=k, rounds=rounds)
    expected, centres = plain_clusters(rows, k, rounds)
    assert sorted(map(tuple, assigned.collect())) == expected
    assert [r.CENTROID for r in kept.orderBy("CLUSTER").collect()] == centres


def test_tree_finds_the_smallest_nearest_number():
    random = np.random.default_rng(1)
    centroids = random.integers(-3, 4, (60, 3))  # many at equal distance, some equal
    vectors = random.integers(-4, 5, (500, 3))
    number, distance = clusters.VantageTree(centroids).nearest(vectors)
    every = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
    assert (number == every.argmin(axis=1)).all() and (distance == every.min(axis=1)).all()


def test_tree_leaves_far_centroids_out():
    centroids = np.arange(1000)[:, None] * np.array([[100, 0]])
    tree = clusters.VantageTree(centroids)
    seen = []
    visit = tree._visit
    tree._visit = lambda node, *rest: (seen.append(node), visit(node, *rest))
    assert tree.nearest(np.array([[31_404, 5]]))[0] == [314]
    assert len(seen) < 60


def test_few_or_no_vectors(spark):
    assigned, kept = clusters.cluster_vectors(table(spark, [(1, [0.5, 0.5]), (2, [0.25, 0.5])]), k=8)
    assert (assigned.count(), kept.count()) == (2, 2)
    assigned, kept = clusters.cluster_vectors(table(spark, ODD[:3]), k=8)
    assert (assigned.count(), kept.count()) == (0, 0)


def test_whitened_vectors_match_the_covariance(spark):
    rows = some_vectors()
    found = whitening.whiten(table(spark, rows + ODD), components=4).collect()
    x = np.array([[math.floor(64 * float(np.float32(c))) + 1_000_000 for c in v] for _, v in rows])
    n, sums = len(x), x.sum(axis=0)
    apart = x - sums / n
    values, axes = np.linalg.eigh(apart.T @ apart / n)
    values, axes = values[::-1], axes[:, ::-1]
    assert len(found) == 4 * n and {r.N for r in found} == {n}
    assert max(r.IDENTITY_ERROR for r in found) < 1e-9
    assert sorted({(r.ID, int(r.DEVIATION)) for r in found}) == sorted(
        {(i, sum((n * int(a) - int(s)) ** 2 for a, s in zip(v, sums, strict=True))) for (i, _), v in zip(rows, x, strict=True)})
    for at in range(4):
        white = {r.ID: r.WHITENED for r in found if r.COMPONENT == at + 1}
        expected = {i: w for (i, _), w in zip(rows, apart @ axes[:, at] / math.sqrt(values[at]), strict=True)}
        sign = np.sign(white[0] * expected[0])
        assert all(abs(white[i] - sign * w) < 1e-8 for i, w in expected.items())
        share = next(r.EXPLAINED for r in found if r.COMPONENT == at + 1)
        assert abs(share - values[at] / values.sum()) < 1e-12


def test_small_eigenvalues_keep_their_digits():
    random = np.random.default_rng(2)
    axes, _ = np.linalg.qr(random.normal(size=(12, 12)))
    values = 10.0 ** -np.arange(12)
    factor = axes * np.sqrt(values)
    scale = np.diag(10.0 ** np.arange(0, -12, -1))
    assert np.allclose((whitening.orthogonal_columns(factor) ** 2).sum(axis=0) / values, 1, rtol=1e-9)
    graded = scale @ (np.eye(12) + 0.1) @ scale  # its eigenvalues span 22 decades
    found = (whitening.orthogonal_columns(whitening.pivoted_cholesky(graded + 0.0)) ** 2).sum(axis=0)
    assert found[0] > found[-1] > 0


def test_vectors_without_spread_have_no_components(spark):
    for rows in ([(1, [0.5, 0.25])] * 3, [(1, [0.5, 0.25])], ODD[:3]):
        assert whitening.whiten(table(spark, rows)).count() == 0
    flat = [(i, [i / 10, 0.5, -i / 10]) for i in range(10)]  # all spread lies on one line
    assert {r.COMPONENT for r in whitening.whiten(table(spark, flat)).collect()} <= {1, 2}
