"""Visits from events in any order, against a loop over all events (all made up)."""

import datetime as dt
import math
import random

import pytest

from starmart.streaming.feed_stream import feed_stream
from starmart.streaming.sessions import UserSessions, run_session_job

SCHEMA = "event_id long, ts timestamp_ntz, user_id long, event_type string, value double"
START = dt.datetime(2024, 1, 1, 20)


def made_up():
    rng = random.Random(6)
    rows = [(i, START + dt.timedelta(minutes=5 * rng.randint(0, 400)), rng.choice([1, 1, 1, 2, 3]),
             rng.choice(["view", "purchase", "Purchase", None]), rng.choice([1.1, 2.25, None, math.nan])) for i in range(260)]
    return rows + rows[:30] + [(900, None, 1, "view", 1.0), (901, START, None, "view", 1.0)]


def visits(rows):
    found = []
    for user in (1, 2, 3):
        own = sorted({str(r): r for r in rows if r[2] == user and r[1]}.values(), key=lambda r: r[1])
        for r in own:
            if not found or found[-1][0] != user or r[1] - found[-1][2] >= dt.timedelta(minutes=30):
                found.append([user, r[1], r[1], 0, 0, 0.0])
            found[-1][2] = r[1]
            found[-1][3] += 1
            if r[3] == "purchase":
                found[-1][4] += 1
                found[-1][5] += r[4] if r[4] and not math.isnan(r[4]) else 0
    return [(*v[:5], round(v[5], 6)) for v in found]


@pytest.mark.parametrize("seed", [1, 2])
def test_visits_do_not_depend_on_arrival(spark, scratch, seed):
    rows = made_up()
    random.Random(seed).shuffle(rows)
    landing = f"{scratch}/landing"
    for i in range(0, len(rows), 60):
        spark.createDataFrame(rows[i:i + 60], SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    schema = spark.read.parquet(landing).schema
    sessions, calls = UserSessions(spark, f"{scratch}/out", schema), []

    def stops(events, batch):
        sessions(events, batch)
        calls.append(batch)
        if len(calls) == 2:
            raise RuntimeError("stopped")

    with pytest.raises(Exception, match="stopped|terminated"):
        run_session_job(feed_stream(spark, landing, schema), stops, f"{scratch}/progress")
    run_session_job(feed_stream(spark, landing, schema), stops, f"{scratch}/progress")
    found = sorted((*tuple(r)[:5], round(r.PURCHASEVALUE, 6)) for r in sessions.visits().collect())
    assert found == sorted(visits(rows))
    assert 0 < sessions.late.rows().count() < len(rows)
