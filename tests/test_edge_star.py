"""Split, store, join and KPIs on a hand-made sheet with every edge case."""

import datetime as dt

import pytest

from starmart.operators import kpi
from starmart.operators.star import KeyConflictError, join_star, split_star
from starmart.sources import store
from tests.fixtures import EDGE_ROWS, edge_sheet, edge_spec


@pytest.fixture()
def joined(spark, scratch):
    star = split_star(edge_sheet(spark), edge_spec())
    store.publish_star(star, scratch)
    return join_star(store.load_star(spark, scratch, "Sales").star)


def test_table_sizes(spark, scratch):
    star = split_star(edge_sheet(spark), edge_spec())
    listing = store.publish_star(star, scratch)
    counts = {t.name: t.rowcount for t in listing.tables}
    assert counts == {"fact_SALES": 7, "dim_PRODUCT": 3, "dim_CUSTOMER": 5, "dim_ORDER": 6}
    assert [t.name for t in listing.tables] == ["dim_PRODUCT", "dim_CUSTOMER", "dim_ORDER", "fact_SALES"]
    assert listing.tables[0].columns == ["UNITPRICE", "PRODUCTID"]


def test_joined_rows(joined):
    assert joined.count() == 7


def test_revenue_by_month(joined):
    rows = [(r.MONTHSTART, r.MONTH, r.REVENUE) for r in kpi.revenue_by_month(joined).collect()]
    assert rows == [(dt.date(2017, 11, 1), "Nov", 60.0), (dt.date(2017, 12, 1), "Dec", 0.0),
                    (dt.date(2018, 1, 1), "Jan", 45.0), (dt.date(2018, 2, 1), "Feb", 0.0)]


def test_orders_and_running_mean(joined):
    counts = [r.ORDERSPERMONTH for r in kpi.orders_per_month(joined).collect()]
    assert counts == [3, 0, 2, 1]
    means = [r.AVERAGEGORDERVOLUMEPERMONTH for r in kpi.running_avg_order_volume(joined).collect()]
    assert means == pytest.approx([3.0, 1.5, 5 / 3, 1.5])


def test_revenue_by_segment(joined):
    rows = [(r.CUSTOMERSEGMENT, r.REVENUE) for r in kpi.revenue_by_segment(joined).collect()]
    assert rows == [("Retail", 70.0), ("Trade", 30.0), ("Online", 0.0)]


def test_top_customers(joined):
    rev = [(r.CUSTOMERID, r.CUSTOMERNAME, r.LIFETIMEREVENUE) for r in kpi.top_customers(joined, 10).collect()]
    assert rev == [(1, "Ada", 30.0), (2, "Bo", 30.0), (3, "Cy", 6.0), (5, "Di", 0.0)]
    vol = [(r.CUSTOMERID, r.LIFETIMEORDERVOLUME)
           for r in kpi.top_customers(joined, 10, "Lifetime Order Volume").collect()]
    assert vol == [(1, 2), (3, 2), (2, 1), (5, 1)]


def test_top_n_bounds(joined):
    assert kpi.top_customers(joined, 0).count() == 0
    assert kpi.top_customers(joined, None).count() == 4
    assert kpi.top_customers(joined, 100).count() == 4
    with pytest.raises(ValueError):
        kpi.top_customers(joined, -1)
    with pytest.raises(ValueError):
        kpi.top_customers(joined, 3, "profit")


def test_kpi_report_matches_single_kpis(joined):
    report = kpi.kpi_report(joined)
    got = {(r.KPI, r.POSITION): r.VALUE for r in report.collect()}
    assert got[("revenue_by_month", 2)] == 0.0
    assert got[("running_avg_order_volume", 3)] == pytest.approx(5 / 3)
    assert got[("revenue_by_segment", 1)] == 70.0
    assert got[("top_customers_by_volume", 2)] == 2.0
    assert len([k for k in got if k[0] == "top_customers_by_revenue"]) == 4


def test_conflicting_dimension_rows(spark, scratch):
    rows = list(EDGE_ROWS)
    rows[3] = rows[3][:3] + (6.0,) + rows[3][4:]
    star = split_star(edge_sheet(spark, rows), edge_spec())
    assert star.dims["PRODUCT"].count() == 4
    joined = join_star(star)
    assert joined.count() == 11
    grand = joined.where("REVENUE IS NOT NULL").groupBy().sum("REVENUE").collect()[0][0]
    assert grand == pytest.approx(152.0)
    with pytest.raises(KeyConflictError):
        store.publish_star(star, scratch, check_keys=True)
