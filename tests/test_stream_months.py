"""Monthly counts of the change feed with empty months shown."""

import os
from types import SimpleNamespace

from starmart.streaming.feed_stream import monthly_lines, monthly_lines_with_gaps


def test_empty_months_show_zero_between_others_only(spark, data_dir):
    feed = spark.read.parquet(os.path.join(data_dir, "sf0.001", "sales_feed.parquet"))
    log = SimpleNamespace(rows=lambda: feed.where("month(ORDERDATE) NOT IN (8, 9)"))
    counted = {r.MONTHSTART: r.LINES for r in monthly_lines(log).collect()}
    filled = monthly_lines_with_gaps(log).collect()
    assert {r.MONTHSTART: r.ORDERSPERMONTH for r in filled if r.ORDERSPERMONTH} == counted
    months = [12 * r.MONTHSTART.year + r.MONTHSTART.month for r in filled]
    assert months == list(range(months[0], months[-1] + 1))
    assert {r.MONTH for r in filled if not r.ORDERSPERMONTH} >= {"Aug", "Sep"}
    assert filled[0].ORDERSPERMONTH and filled[-1].ORDERSPERMONTH
