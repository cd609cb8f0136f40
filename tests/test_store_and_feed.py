"""Star store versions, stopped publishes and the change feed (hand-made rows)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.operators import feed as ops
from starmart.operators.star import join_star, split_star
from starmart.sources import store
from tests.fixtures import edge_sheet, edge_spec


def test_fewer_dimensions_never_load_stale_table(spark, scratch):
    sheet = edge_sheet(spark)
    store.publish_star(split_star(sheet, edge_spec()), scratch)
    store.publish_star(split_star(sheet, edge_spec().without("ORDER")), scratch)
    loaded = store.load_star(spark, scratch, "SALES")
    assert list(loaded.star.dims) == ["PRODUCT", "CUSTOMER"]
    assert "ORDERDATE" in loaded.star.fact.columns
    assert join_star(loaded.star).count() == 7


def test_stopped_publish_keeps_previous_star(spark, scratch):
    sheet = edge_sheet(spark)
    first = store.publish_star(split_star(sheet, edge_spec()), scratch)

    def stop(name):
        raise KeyboardInterrupt(name)

    smaller = split_star(sheet.where("`Order ID` < 3"), edge_spec())
    with pytest.raises(KeyboardInterrupt):
        store.publish_star(smaller, scratch, after_table=stop)
    assert store.read_table_list(spark, scratch, "SALES").generation == first.generation
    assert join_star(store.load_star(spark, scratch, "SALES").star).count() == 7
    store.publish_star(smaller, scratch)
    assert join_star(store.load_star(spark, scratch, "SALES").star).count() == 3


def test_missing_star_is_an_error(spark, scratch):
    with pytest.raises(FileNotFoundError):
        store.load_star(spark, scratch, "SALES")
    with pytest.raises(ValueError):
        store.load_star(spark, "", "SALES")


def _feed(spark, rows):
    cols = ["FEEDOFFSET", "RECEIVEDAT", "CHANGETYPE", "ORDERID", "PRODUCTID", "CUSTOMERID", "REVENUE", "ORDERDATE"]
    schema = ("FEEDOFFSET bigint, RECEIVEDAT timestamp_ntz, CHANGETYPE string, ORDERID bigint, PRODUCTID bigint, "
              "CUSTOMERID bigint, REVENUE double, ORDERDATE timestamp_ntz")
    return spark.createDataFrame(rows, schema).select(*cols)


def t(h):
    return dt.datetime(2018, 7, 1, h)


def test_resends_updates_and_deletes(spark):
    day = dt.datetime(2018, 6, 30)
    rows = [
        (1, t(1), "insert", 10, 1, 7, 5.0, day),
        (2, t(2), "update", 10, 1, 7, 6.0, day),
        (3, t(3), "insert", 10, 1, 7, 5.0, day),  # made-up resend of row 1, ignored
        (4, t(4), "insert", 11, 1, 7, float("nan"), day),
        (5, t(5), "delete", 11, 1, 7, None, None),
        (6, t(6), "insert", 12, 2, 8, None, day),
        (7, t(7), "insert", 12, 2, 8, None, day),  # made-up resend of row 6
    ]
    feed = _feed(spark, rows)
    kept = {r.FEEDOFFSET for r in ops.drop_resends(feed).collect()}
    assert kept == {1, 2, 4, 5, 6}
    deciding = {(r.ORDERID, r.PRODUCTID): r.FEEDOFFSET for r in ops.deciding_rows(feed).collect()}
    assert deciding == {(10, 1): 2, (11, 1): 5, (12, 2): 6}
