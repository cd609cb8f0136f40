"""Rows that limits, cuts or repeated keys must not lose or multiply."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.functions.dates import date_layout
from starmart.operators import kpi, learning
from starmart.operators.feed import merge_into_fact
from starmart.operators.sampling import stratified_sample
from starmart.operators.star import COPIES, join_star, split_star
from starmart.plans import sales
from starmart.sources import store, tables
from starmart.sources.workbooks import read_workbooks, rejected_files, sheet_inventory
from tests.fixtures import d, edge_sheet, edge_spec
from tests.test_workbooks import workbook


@pytest.fixture(scope="module")
def many_without_product(spark):
    rows = [(i, d("2018-01-05"), None, float(i), i % 7, "Ada", "Retail", 1.25) for i in range(200)]
    rows += [(i, d("2018-02-05"), 5, float(i % 3), i % 7, "Ada", "Retail", 2.0) for i in range(200, 230)]
    return split_star(edge_sheet(spark, rows), edge_spec())


def test_counted_products_give_the_same_kpis_with_one_row_per_line(many_without_product):
    star = many_without_product
    whole, counted = join_star(star), join_star(star, counted=("PRODUCT",))
    assert whole.count() == 200 * 200 + 30 * 3 == counted.agg(F.sum(COPIES)).first()[0]
    assert counted.count() == 230
    for measure in (kpi.revenue_by_month, kpi.orders_per_month, kpi.running_avg_order_volume, kpi.revenue_by_segment,
                    kpi.customer_lifetime_revenue, kpi.customer_lifetime_volume, kpi.average_order_value_per_month,
                    kpi.null_group_keys, kpi.kpi_report):
        assert sorted(measure(whole).collect(), key=str) == sorted(measure(counted).collect(), key=str)


def test_running_means_of_known_counts(spark):
    counts = [31, 28, 35, 30]  # made-up months
    df = spark.createDataFrame([(dt.date(2017, i + 1, 1), n) for i, n in enumerate(counts)], "MONTHSTART date, N long")
    means = [r.M for r in kpi.running_mean(df, "N", "M").orderBy("MONTHSTART").collect()]
    assert means == [31.0, 29.5, 94 / 3, 31.0]


def test_feed_keeps_columns_of_a_star_without_orders(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    star = sales.sheet_star(spark, folder)
    orders = star.dims["ORDER"].groupBy("ORDERID").agg(F.max("ORDERDATE").alias("ORDERDATE"))
    fact = star.fact.join(orders, "ORDERID").withColumn("OWN", F.lit("x"))
    merged = merge_into_fact(fact, tables.sales_feed(spark, folder))
    assert set(merged.columns) == set(fact.columns)
    assert merged.where("ORDERDATE IS NOT NULL AND OWN IS NULL").count() > 0 < merged.where("OWN = 'x'").count()


def test_same_seed_draws_the_same_rows_in_any_order(spark):
    df = spark.range(5000).select((F.col("id") % 900).alias("v"), (F.col("id") % 3).alias("g"))
    draw = lambda x: sorted(map(tuple, stratified_sample(x, F.col("g"), 40, seed=3).collect()))
    assert draw(df) == draw(df.repartition(7).orderBy(F.desc("v"))) and len(draw(df)) == 120


def test_date_text_layouts_are_exact(spark):
    texts = {"2017-03-04": "iso_date", "2017-03-04\n": "other", "　": "blank", " \t": "blank", "": "blank",
             "3/4/2017": "us_date", "3/4/2017 1:05\n": "other"}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.l for r in df.select("t", date_layout(F.col("t")).alias("l")).collect()} == texts


def test_reader_keeps_its_star_and_excluded_columns_stay(spark, scratch):
    sheet = edge_sheet(spark).withColumn("DATE NOTE", F.lit("not a date"))
    listing = store.publish_star(split_star(sheet, edge_spec()), scratch)
    opened = store.load_star(spark, scratch, listing.name, exclude=("DATENOTE",)).star.fact
    before = opened.count()
    for _ in range(2):
        store.publish_star(split_star(sheet.limit(1), edge_spec()), scratch)
    assert opened.count() == opened.where("DATENOTE = 'not a date'").count() == before > 1


def test_empty_months_do_not_lower_the_forecast(spark):
    months = [(dt.date(2017 + i // 12, i % 12 + 1, 1), 0.0 if i == 8 else 100.0, i != 8) for i in range(18)]
    df = spark.createDataFrame(months, "MONTHSTART date, REVENUE double, HASORDERS boolean")
    found = [r.FORECAST for r in learning.revenue_forecast(df).collect() if r.REVENUE is None]
    assert len(found) == 6 and all(abs(x - 100) < 10 for x in found)


def test_workbook_with_a_damaged_sheet_is_listed_and_the_rest_read(spark):
    # Made-up workbooks; the second one's sheet is cut short.
    good = workbook([(1, dt.datetime(2017, 1, 2), "Ada", "2017-01-03", 5)])
    import io
    import zipfile
    buffer = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(good)) as old, zipfile.ZipFile(buffer, "w") as new:
        for name in old.namelist():
            data = old.read(name)
            new.writestr(name, data[:len(data) // 2] if name.endswith("sheet1.xml") else data)
    rows = [("a.xlsx", None, len(good), bytearray(good)), ("b.xlsx", None, 1, bytearray(buffer.getvalue()))]
    files = spark.createDataFrame(rows, "path string, modificationTime timestamp, length long, content binary")
    assert [r.SOURCEPATH for r in rejected_files(files).collect()] == ["b.xlsx"]
    assert {r.SOURCEPATH for r in sheet_inventory(files).collect()} == {"a.xlsx"}
    assert [r.SOURCEPATH for r in read_workbooks(files).collect()] == ["a.xlsx"]
