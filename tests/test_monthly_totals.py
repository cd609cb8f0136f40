"""Totals kept up to date by the feed against a full recount after each day."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.functions.money import money_sum
from starmart.functions.months import month_start
from starmart.operators.feed import drop_resends, updated_lines
from starmart.plans import sales
from starmart.sources import tables
from starmart.sources.totals import MonthlyTotals


@pytest.fixture(scope="module")
def lines(spark, data_dir):
    return sales.conformed_sales_star(spark, f"{data_dir}/sf0.001").cache()


@pytest.fixture(scope="module")
def feed(spark, data_dir):
    return tables.sales_feed(spark, f"{data_dir}/sf0.001").cache()


def recount(lines, feed, day):
    return {(day, r.MONTHSTART, round(r.REVENUE, 6), r.N) for r in updated_lines(lines, feed.where(F.col("RECEIVEDAT").cast("date") <= day))
            .where("ORDERDATE IS NOT NULL").groupBy(month_start(F.col("ORDERDATE")).alias("MONTHSTART"))
            .agg(money_sum(F.col("REVENUE")).alias("REVENUE"), F.count("*").alias("N")).collect()}


def test_totals_equal_a_recount_after_each_day(spark, lines, feed, scratch, monkeypatch):
    days = [r[0] for r in drop_resends(feed).select(F.col("RECEIVEDAT").cast("date")).distinct().sort("RECEIVEDAT").collect()]
    whole, steps = MonthlyTotals(spark, f"{scratch}/whole"), MonthlyTotals(spark, f"{scratch}/steps")
    for totals in (whole, steps):
        totals.start(lines)
    whole.apply(feed)
    steps.apply(feed, until=days[0] - dt.timedelta(days=1))  # nothing yet
    steps.apply(feed, until=days[3])
    with monkeypatch.context() as m:
        m.setattr("starmart.sources.hadoopfs.write_text_atomically", lambda *_: (_ for _ in ()).throw(OSError("stopped before the commit")))
        with pytest.raises(OSError, match="stopped"):
            steps.apply(feed, until=days[len(days) // 2])
    for until in (days[3], days[len(days) // 2], None, None):
        steps.apply(feed, until=until)
    assert len(steps.runs()) == 4
    found = [{(r.ASOF, r.MONTHSTART, round(r.REVENUE, 6), r.ORDERSPERMONTH) for r in t.restatements().collect()} for t in (whole, steps)]
    assert found[0] == found[1] and {r[0] for r in found[0]} == set(days)
    for day in (days[0], days[3], days[4], days[-1]):
        assert {r for r in found[0] if r[0] == day} == recount(lines, feed, day)
