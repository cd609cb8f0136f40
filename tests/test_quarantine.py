"""Rows with unreadable dates are set aside, and columns only named like dates stay as they are."""

from starmart.operators.layout import StarSpec
from starmart.operators.star import split_star
from starmart.plans.sales import publish_readable
from starmart.sources import store


def test_bad_dates_go_to_quarantine(spark, scratch):
    # Made-up dates, some of them deliberately broken.
    dates = ["2017-03-04", "3/4/2017 14:05", None, " ", "returned", "2017-02-30", "3/4/2017 25:00", "returned"]
    sheet = spark.createDataFrame([(i if i < 7 else 4, 1, d) for i, d in enumerate(dates)],
                                  "`Line No` long, `Order ID` long, `Delivery Date` string")
    listing = publish_readable(sheet, StarSpec.of("Sales", {"ORDER": []}), scratch)
    counts = {t.name: t.rowcount for t in listing.tables}
    assert counts["quarantine_SALES"] == 3 and counts["fact_SALES"] == 4
    loaded = store.load_star(spark, scratch, "Sales").star
    assert list(loaded.dims) == ["ORDER"]
    assert sorted(r.LINENO for r in loaded.fact.collect()) == [0, 1, 2, 3]


def test_excluded_columns_are_not_converted(spark, scratch):
    sheet = spark.createDataFrame([(1, "Kim", 3)], "`Order ID` long, `Updated By` string, `Update Count` long")
    store.publish_star(split_star(sheet, StarSpec.of("Sales", {"ORDER": []})), scratch)
    fact = store.load_star(spark, scratch, "Sales", exclude=("Updated By", "Update Count")).star.fact
    assert [tuple(r) for r in fact.collect()] == [(1, "Kim", 3)]
