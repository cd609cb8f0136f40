"""Inactive customers lose their identity in every stored table.  All names and figures are made up."""

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from starmart.operators.layout import StarSpec
from starmart.operators.star import join_star, split_star
from starmart.plans import sales
from starmart.sources import store
from starmart.sources.anonymise import FIRST_NEW_ID, anonymise_inactive, replaced, with_new_ids

SPEC = StarSpec.of("Sales", {"CUSTOMER": [], "ORDER": ["ORDERDATE"]}, [])
DAY = dt.datetime(2018, 6, 30, 12)
ROWS = [
    (1, 10, "Ann", "N", DAY, 1.0), (2, 11, "Bo", "S", DAY - dt.timedelta(365), 2.0),
    (3, 12, "Cy", "S", DAY - dt.timedelta(365, 1), 3.0), (4, 12, "Cy", "S", DAY - dt.timedelta(400), None),
    (5, 13, "Di", None, None, 5.0), (6, None, None, None, DAY - dt.timedelta(900), 6.0),
    (7, 14, None, "N", DAY - dt.timedelta(500), 7.0), (8, 15, "Ed", "N", DAY - dt.timedelta(700), 8.0), (9, 15, "Ed", "N", None, 9.0),
]
SCHEMA = "`Order ID` long, `Customer ID` long, `Customer Name` string, `Customer Region` string, `Order Date` timestamp_ntz, Revenue double"


def test_only_inactive_customers_change(spark, scratch):
    sheet = spark.createDataFrame(ROWS, SCHEMA)
    aside = spark.createDataFrame([(12, "Cy", "30.30.2017"), (10, "Ann", "?")], "CUSTOMERID long, CUSTOMERNAME string, ORDERDATE string")
    store.publish_star(split_star(sheet, SPEC), scratch, quarantine=aside)
    before = store.read_table_list(spark, scratch, "Sales")
    assert anonymise_inactive(spark, scratch, "Sales") == []
    listing = store.read_table_list(spark, scratch, "Sales")
    joined = {r.ORDERID: r for r in join_star(store.load_star(spark, scratch, "Sales").star).collect()}
    assert len(joined) == len(ROWS)
    for order, customer, name, region, date, revenue in ROWS:
        row = joined[order]
        assert (row.CUSTOMERREGION, row.ORDERDATE, row.REVENUE) == (region, date, revenue)
        if customer in (12, 14, 15):
            assert row.CUSTOMERID >= FIRST_NEW_ID and row.CUSTOMERNAME is None
        else:
            assert (row.CUSTOMERID, row.CUSTOMERNAME) == (customer, name)
    assert joined[3].CUSTOMERID == joined[4].CUSTOMERID and joined[8].CUSTOMERID == joined[9].CUSTOMERID
    assert len({joined[n].CUSTOMERID for n in (3, 7, 8)}) == 3
    held = next(t for t in listing.tables if t.role == store.QUARANTINE)
    assert {tuple(r) for r in store.read_stored(spark, held, convert_dates=False).collect()} == {
        (joined[3].CUSTOMERID, None, "30.30.2017"), (10, "Ann", "?")}
    orders = {t.path for t in before.tables if t.dimension == "ORDER"}
    assert {t.path for t in before.tables} & {t.path for t in listing.tables} == orders  # without customers: not written again
    for table in before.tables:
        assert os.path.exists(table.path) == (table.path in orders)


def test_files_that_a_branch_needs_are_reported(spark, scratch):
    store.publish_star(split_star(spark.createDataFrame(ROWS, SCHEMA), SPEC), f"{scratch}/a")
    store.branch_star(spark, f"{scratch}/a", "Sales", f"{scratch}/b")
    needed = [t.path for t in store.read_table_list(spark, f"{scratch}/b", "Sales").tables if "CUSTOMERID" in t.columns]
    assert anonymise_inactive(spark, f"{scratch}/a", "Sales") == sorted(needed)
    again = {r[0] for r in store.load_star(spark, f"{scratch}/a", "Sales").star.fact.select("CUSTOMERID").collect()}
    anonymise_inactive(spark, f"{scratch}/a", "Sales")
    later = {r[0] for r in store.load_star(spark, f"{scratch}/a", "Sales").star.fact.select("CUSTOMERID").collect()}
    assert {i for i in again & later if i} == {10, 11, 13}  # ids are never used again


def test_new_ids_are_distinct_and_random(spark):
    old = spark.range(2000).select(F.col("id").alias("OLDID"))
    runs = [{r.OLDID: r.NEWID for r in with_new_ids(old, FIRST_NEW_ID + 5).collect()} for _ in range(2)]
    assert all(len(set(run.values())) == 2000 and min(run.values()) > FIRST_NEW_ID + 5 for run in runs)
    assert sum(runs[0][i] == runs[1][i] for i in range(2000)) < 50
    rising = sum(runs[0][i] < runs[0][i + 1] for i in range(1999))
    assert 800 < rising < 1200


def test_rows_of_active_customers_are_not_shuffled(spark):
    rows = spark.createDataFrame([(10, "Ann"), (12, "Cy"), (None, "?")], "CUSTOMERID long, CUSTOMERNAME string")
    found = replaced(rows, spark.createDataFrame([(12, FIRST_NEW_ID)], "OLDID long, NEWID long").hint("broadcast"), "CUSTOMERID", ("CUSTOMERNAME",))
    assert {tuple(r) for r in found.collect()} == {(10, "Ann"), (FIRST_NEW_ID, None), (None, "?")}
    steps = found._jdf.queryExecution().sparkPlan().toString()
    assert "RepartitionByExpression" not in steps.split("LeftAnti")[0] and "Exchange" not in steps.split("LeftAnti")[0]


def test_sales_figures_stay(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    plain, changed = sales.conformed_sales_star(spark, folder), sales.anonymise_inactive_customers(spark, folder)
    assert changed.columns == plain.columns
    last = {r[0]: r[1] for r in plain.groupBy("CUSTOMERID").agg(F.max("ORDERDATE")).collect()}
    newest = max(d for d in last.values() if d)
    gone = {c for c, d in last.items() if d and d < newest - dt.timedelta(365)}
    assert gone

    def rows(df, hidden):
        return Counter(str(r.asDict() | ({"CUSTOMERID": 0, "CUSTOMERNAME": 0} if hidden(r.CUSTOMERID) else {})) for r in df.collect())

    assert rows(plain, gone.__contains__) == rows(changed, lambda c: c >= FIRST_NEW_ID)
    assert changed.where(F.col("CUSTOMERID") >= FIRST_NEW_ID).select("CUSTOMERID").distinct().count() == len(gone)
