"""Vector searches against brute force over all rows."""

import math

import numpy as np

from starmart.llm.forest import nearest_neighbours
from starmart.llm.topk import exact_top_k

SCHEMA = "vec_id long, embedding array<float>, RANK string"


def made_up(rows=700, width=12):
    rng = np.random.default_rng(11)
    points = rng.normal(size=(rows, width)) * 0.2
    points[100:260] = points[100]          # many equal vectors
    points[300] = 0
    out = [(i, [float(x) for x in np.float32(p)], "clash") for i, p in enumerate(points)]
    out[20] = (20, None, "clash")
    out[40] = (40, [None] + out[40][1][1:], "clash")
    out[60] = (60, [float("nan")] + out[60][1][1:], "clash")
    out[80] = (80, [float("inf")] + out[80][1][1:], "clash")
    out[81] = (81, [1.0], "clash")
    return out


def good(rows, zero):
    return [(i, v) for i, v, _ in rows if v and len(v) > 1 and all(x is not None and math.isfinite(x) for x in v)
            and (zero or any(v))]


def test_threshold_search_equals_brute_force(spark):
    rows = made_up()
    df = spark.createDataFrame(rows, SCHEMA)
    found = {}
    for r in exact_top_k(df, df.where("vec_id % 20 = 0"), k=20).orderBy("QUERY_ID", "RANK").collect():
        found.setdefault(r.QUERY_ID, []).append((r.RANK, r.ID, r.SCORE))
    whole = [(i, [math.floor(64 * x) for x in v]) for i, v in good(rows, True)]
    expected = {}
    for q, a in whole:
        if q % 20 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in whole if i != q)[:20]
            expected[q] = [(n + 1, i, -s) for n, (s, i) in enumerate(scores)]
    assert found == expected


def test_forest_finds_nine_in_ten(spark):
    rows = made_up(3000, 24)
    df = spark.createDataFrame(rows, SCHEMA)
    found = nearest_neighbours(df, df.where("vec_id % 50 = 0"), k=5).collect()
    fit = good(rows, False)
    ids, points = np.array([i for i, _ in fit]), np.array([v for _, v in fit])
    hits = total = 0
    for q in ids[ids % 50 == 0]:
        v = points[ids == q][0]
        cosine = points @ v / np.linalg.norm(points, axis=1) / np.linalg.norm(v)
        best = np.lexsort((ids, -np.round(cosine, 12)))
        expected = [i for i in ids[best] if i != q][:5]
        mine = sorted((r.RANK, r.ID, r.SCORE) for r in found if r.QUERY_ID == q)
        assert [r for r, _, _ in mine] == [1, 2, 3, 4, 5]
        assert all(abs(cosine[ids == i][0] - s) < 1e-12 for _, i, s in mine)
        hits += len({i for _, i, _ in mine} & set(expected))
        total += 5
    assert hits >= 0.9 * total


def test_few_and_no_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_top_k(empty, empty).count() == nearest_neighbours(empty, empty).count() == 0
    two = spark.createDataFrame([(1, [1.0, 0.0], ""), (2, [1.0, 0.0], "")], SCHEMA)
    assert {tuple(r) for r in exact_top_k(two, two).collect()} == {(1, 1, 2, 4096), (2, 1, 1, 4096)}
    assert {tuple(r) for r in nearest_neighbours(two, two).collect()} == {(1, 1, 2, 1.0), (2, 1, 1, 1.0)}
