"""Customer history, conformed dimensions and the forecast's check on unseen months, on small made-up rows."""

import datetime as dt

from starmart.operators import learning
from starmart.operators.customers import attribute_history
from starmart.operators.layout import StarSpec
from starmart.operators.star import conformed_star, join_star


def test_history_keeps_returns_to_earlier_values_and_skips_repeats(spark):
    known = spark.createDataFrame([(1, "Ann", "N", None)],
                                  "CUSTOMERID long, CUSTOMERNAME string, CUSTOMERREGION string, CUSTOMERSEGMENT string")
    day = [dt.datetime(2018, 7, d) for d in range(1, 9)]
    rows = [(1, day[0], "update", 1, "Ann", "N", None), (2, day[1], "update", 1, "Ann", "S", None),
            (3, day[1], "insert", 1, "Ann", "S", None), (4, day[2], "delete", 1, None, None, None),
            (5, day[3], "insert", 1, "Ann", "S", None), (6, day[4], "update", 1, "Ann", "N", None),
            (7, day[5], "insert", 2, None, None, None), (8, day[5], "update", 2, "Bo", None, None)]
    feed = spark.createDataFrame(rows, "FEEDOFFSET long, RECEIVEDAT timestamp_ntz, CHANGETYPE string, CUSTOMERID long, "
                                       "CUSTOMERNAME string, CUSTOMERREGION string, CUSTOMERSEGMENT string")
    # The last change of customer 1 equals its first in content but for the kind of arrival.
    feed = feed.withColumn("ORDERID", feed.FEEDOFFSET)
    found = sorted((r.CUSTOMERID, r.VERSION, r.CUSTOMERNAME, r.CUSTOMERREGION, r.VALIDFROM, r.VALIDTO)
                   for r in attribute_history(known, feed).collect())
    assert found == [(1, 1, "Ann", "N", None, day[1]), (1, 2, "Ann", "S", day[1], day[4]), (1, 3, "Ann", "N", day[4], None),
                     (2, 1, None, None, day[5], day[5]), (2, 2, "Bo", None, day[5], None)]


def test_conformed_dimensions_never_repeat_lines(spark):
    rows = [(1, "a", 1.0), (1, "a", 2.0), (1, "b", 3.0), (2, "d", 4.0), (2, "c", 5.0), (None, "x", 6.0), (None, "y", 7.0)]
    wide = spark.createDataFrame(rows, "`Product ID` long, `Product Name` string, Revenue double")
    star = conformed_star(wide, StarSpec.of("Sales", {"PRODUCT": []}))
    joined = sorted(join_star(star).select("REVENUE", "PRODUCTNAME").collect())
    assert [tuple(r) for r in joined] == [(1.0, "a"), (2.0, "a"), (3.0, "a"), (4.0, "c"), (5.0, "c"), (6.0, None), (7.0, None)]


def test_backtest_sees_earlier_months_only(spark):
    months = [(dt.date(2017, m, 1), float(100 * m), m != 5) for m in range(1, 10)]
    schema = "MONTHSTART date, REVENUE double, HASORDERS boolean"
    found = learning.forecast_backtest(spark.createDataFrame(months, schema)).orderBy("MONTHSTART").collect()
    assert [(r.MONTHSTART.month, r.REVENUE, r.BASELINE) for r in found] == [(8, 800.0, 700.0), (9, 900.0, 800.0)]
    changed = months[:-1] + [(dt.date(2017, 9, 1), 5.0, True)]
    again = learning.forecast_backtest(spark.createDataFrame(changed, schema)).orderBy("MONTHSTART").collect()
    assert [r.FORECAST for r in again] == [r.FORECAST for r in found]
