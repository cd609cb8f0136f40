"""Operators along time against plain loops over small made-up rows, one key holding half of them."""

import datetime as dt
import random

from pyspark.sql import functions as F

from starmart.operators import timeline

DAY = dt.datetime(2018, 1, 1)


def moments(rng, n):
    """Times over a few weeks, many equal and some at midnight."""
    return [DAY + dt.timedelta(hours=6 * rng.randint(0, 120)) for _ in range(n)]


def keys(rng, n):
    return [rng.choice([1, 1, 1, 2, 3, None]) for _ in range(n)]


def test_as_of_join_equals_a_search_back_in_time(spark):
    rng = random.Random(1)
    left = [(i, k, t if rng.random() < 0.9 else None) for i, (k, t) in enumerate(zip(keys(rng, 300), moments(rng, 300), strict=True))]
    left += left[:5] + [(999, 77, DAY)]
    right = [(k, n, t if n else None, rng.choice(["a", None])) for n, (k, t) in enumerate(
        (k, t) for k, t in zip(keys(rng, 60), moments(rng, 60), strict=True))]
    found = timeline.as_of_join(
        spark.createDataFrame(left, "ID long, K long, AT timestamp_ntz"),
        spark.createDataFrame(right, "K long, N int, SINCE timestamp_ntz, NAME string"), "K", "AT", "SINCE", ["N", "NAME"], latest="N")

    def expected(key, at):
        own = sorted((since or dt.datetime.min, n, name) for k, n, since, name in right if k == key)
        if at is None or not own:
            return None, None
        return ([x for x in own if x[0] <= at] or own[:1])[-1][1:]

    assert found.columns == ["ID", "K", "AT", "N", "NAME"]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(str((i, k, t, *expected(k, t))) for i, k, t in left)


def test_intervals_open_together_equal_all_pairs(spark):
    rng = random.Random(2)
    rows = [(i, k, t, t + dt.timedelta(hours=6 * rng.choice([0, 1, 3, 30, 90])))
            for i, (k, t) in enumerate(zip(keys(rng, 300), moments(rng, 300), strict=True))]
    rng.shuffle(rows)
    found = timeline.open_together(spark.createDataFrame(rows, "ID long, K long, A timestamp_ntz, B timestamp_ntz"), "K", "ID", "A", "B")
    expected = set()
    for i, k, a, b in rows:
        others = [(a2, i2) for i2, k2, a2, b2 in rows if k2 == k and i2 != i and a2 <= b and a <= b2]
        expected.add((k, i, a, b, len(others), min((x for x in others if x > (a, i)), default=(None, None))[1]))
    assert {tuple(r) for r in found.collect()} == expected and found.count() == len(rows)


def test_trailing_sums_equal_a_loop(spark):
    rng = random.Random(3)
    rows = [(i, k, t, rng.randint(-5, 50)) for i, (k, t) in enumerate(zip(keys(rng, 400), moments(rng, 400), strict=True))]
    found = timeline.trailing_sums(spark.createDataFrame(rows, "ID long, K long, AT timestamp_ntz, V long"), "K", "ID", "AT", 7,
                                   {"N": F.lit(1), "SUM": F.col("V")})
    expected = set()
    for i, k, t, _ in rows:
        own = [v for _, k2, t2, v in rows if k2 == k and dt.timedelta(0) < t - t2 <= dt.timedelta(days=7)]
        expected.add((k, i, t, len(own), sum(own)))
    assert {tuple(r) for r in found.collect()} == expected


def test_empty_tables(spark):
    none = spark.createDataFrame([], "ID long, K long, A timestamp_ntz, B timestamp_ntz")
    assert timeline.open_together(none, "K", "ID", "A", "B").count() == 0
    assert timeline.as_of_join(none, none.drop("ID"), "K", "A", "A", ["B"]).count() == 0
