"""Estimates from daily sketches against exact figures of every period."""

import datetime as dt
import random

from starmart.operators import sketches


def test_estimates_stay_within_their_bounds(spark):
    rng = random.Random(5)
    day = dt.datetime(2018, 1, 1)
    rows = [(day + dt.timedelta(days=rng.choice([0, 1, 2, 3, 9, 30, 31, 75]), hours=rng.randint(0, 23)), rng.randint(1, 6000),
             rng.choice([rng.expovariate(0.02), 10.0, None, float("nan")])) for _ in range(30_000)]
    joined = spark.createDataFrame(rows + [(None, 1, 1.0)], "ORDERDATE timestamp_ntz, CUSTOMERID long, REVENUE double")
    found = {(r.DAY, r.DAYS): r for r in sketches.trailing_estimates(sketches.daily_summaries(joined), (1, 7, 30)).collect()}
    assert len(found) == 3 * 76
    for (last, days), r in found.items():
        own = [x for x in rows if dt.timedelta(0) <= last - x[0].date() < dt.timedelta(days=days)]
        exact = len({x[1] for x in own})
        assert abs(r.CUSTOMERS - exact) <= 0.05 * exact
        values = [x[2] for x in own if x[2] is not None and x[2] == x[2]]
        if not values:
            assert r.MEDIANREVENUE is None
            continue
        assert sum(v <= r.MEDIANREVENUE for v in values) >= 0.47 * len(values)
        assert sum(v >= r.MEDIANREVENUE for v in values) >= 0.47 * len(values)
    assert sketches.trailing_estimates(sketches.daily_summaries(joined.limit(0))).count() == 0
