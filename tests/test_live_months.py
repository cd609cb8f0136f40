"""Months kept up to date batch by batch against a recount of all current lines.  All rows are made up."""

import datetime as dt
import math

import pytest

from starmart.operators.feed import drop_resends, first_arrivals
from starmart.streaming.live_months import LiveMonths

SCHEMA = "FEEDOFFSET long, RECEIVEDAT timestamp_ntz, CHANGETYPE string, ORDERID long, PRODUCTID long, ORDERDATE timestamp_ntz, REVENUE double"
JUL, AUG, SEP = (dt.datetime(2018, m, 5) for m in (7, 8, 9))


def row(n, kind, order, date, revenue, product=7):
    return (n, dt.datetime(2018, 10, 1) + dt.timedelta(minutes=n), kind, order, product, date, revenue)


BATCHES = [
    [row(1, "insert", 1, JUL, 10.1), row(2, "insert", 2, JUL, 20.2), row(3, "insert", 3, None, 5.0), row(4, "insert", 4, AUG, None)],
    [row(5, "update", 1, AUG, 11.0), row(6, "update", 1, AUG, 12.0), row(2, "insert", 2, JUL, 20.2), row(7, "insert", 5, SEP, float("nan"))],
    [row(1, "insert", 1, JUL, 10.1), row(8, "delete", 2, None, None), row(9, "insert", 6, SEP, 1.0, None)],  # the first is sent again
    [row(10, "update", 6, JUL, 2.0, None), row(11, "update", 3, SEP, 5.5), row(12, "delete", 99, None, None)],
    [row(13, "insert", 2, AUG, -4.25)],
]


def recount(rows):
    current = {(order, product): (kind, date, revenue) for _, _, kind, order, product, date, revenue in sorted(rows, key=lambda r: r[0])}
    months = {}
    for kind, date, revenue in current.values():
        if kind != "delete" and date:
            total, lines = months.get(date.date().replace(day=1), (0.0, 0))
            months[date.date().replace(day=1)] = (round(total + (0 if revenue is None or math.isnan(revenue) else revenue), 6), lines + 1)
    return months


def test_months_equal_a_recount_after_every_batch(spark, scratch, monkeypatch):
    frames = [spark.createDataFrame(rows, SCHEMA) for rows in BATCHES]
    live, so_far = LiveMonths(spark, scratch, frames[0].schema), []
    for batch, frame in enumerate(frames):
        if batch == 2:  # stopped after the lines were stored, before the months were
            with monkeypatch.context() as m:
                m.setattr(LiveMonths, "_changed_months", lambda *_: (_ for _ in ()).throw(OSError("stopped half-way")))
                with pytest.raises(OSError, match="half-way"):
                    live(frame, batch)
        live(frame, batch)
        live(frame, batch)
        so_far += BATCHES[batch]
        assert {r.MONTHSTART: (r.REVENUE, r.LINES) for r in live.months().collect()} == recount(so_far)
    changed = {(r.BATCH, r.MONTHSTART.month) for r in live.updates().collect()}
    assert changed == {(0, 7), (0, 8), (1, 7), (1, 8), (1, 9), (2, 7), (2, 9), (3, 7), (3, 9), (4, 8)}


def test_short_rows_tell_the_same_contents_apart_as_whole_rows(spark):
    schema = SCHEMA + ", TOTAL double"
    rows = [(*row(1, "insert", 1, JUL, 5.0), None), (*row(2, "insert", 1, JUL, None), 5.0),  # the same value in another column
            (*row(3, "insert", 1, JUL, 5.0), None), (*row(4, "insert", 2, JUL, float("nan")), 0.0),
            (*row(5, "insert", 2, JUL, float("nan")), -0.0), (*row(6, "insert", 2, None, None, None), None), (*row(7, "delete", 2, None, None, None), None)]
    feed = spark.createDataFrame(rows, schema)
    short = first_arrivals(feed, LiveMonths.COLUMNS)
    assert "TOTAL" not in short.columns
    assert sorted(map(str, short.collect())) == sorted(map(str, drop_resends(feed).select(short.columns).collect()))
    assert {r.FEEDOFFSET for r in short.collect()} == {1, 2, 4, 6, 7}
