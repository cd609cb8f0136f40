"""Steps whose disk and memory must not grow faster than the tables."""

import pytest
from pyspark.sql import functions as F
from starmart.operators import kpi, learning
from starmart.operators.baskets import bought_together
from starmart.operators.feed import drop_resends
from starmart.operators.sampling import COPY, stratified_sample
from starmart.operators.star import COPIES, join_star, split_star, with_version
from starmart.plans import analytics
from starmart.sources.store import write_distinct_parquet
from tests.fixtures import d, edge_sheet, edge_spec


@pytest.fixture(scope="module")
def star(spark):
    """A made-up sheet in which many lines lack a product."""
    rows = [(i, d("2018-01-05"), None if i % 4 else 5, float(i), i % 7, "Ada", "Retail", 1.25) for i in range(400)]
    return split_star(edge_sheet(spark, rows), edge_spec())


@pytest.fixture()
def shuffled_joins(spark):
    """Joins as large tables get them: both sides shuffled, each group where its hash says."""
    names = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def below_first_shuffle(df):
    """The steps between the input and the first shuffle."""
    return plan(df).rsplit("Exchange", 1)[1]


def test_lines_without_product_are_joined_by_many_tasks(star, shuffled_joins):
    joined = join_star(star).where("PRODUCTID IS NULL")
    tasks = joined.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == 300 * 300
    assert len(tasks) > 1


def test_dimension_with_most_attributes_is_joined_last(star, shuffled_joins):
    # A shuffle after that join would move the rows that it multiplies.
    last = next(line for line in plan(join_star(star)).splitlines() if "Join" in line)
    assert "[coalesce(CUSTOMERID" in last  # customers have two attributes here, products and orders one


def test_sample_draws_single_copies_of_counted_lines(star):
    lines = join_star(star, counted=("PRODUCT",))
    drawn = stratified_sample(lines, F.lit("all"), 50, seed=3)
    assert COPIES not in drawn.columns and drawn.where(f"{COPY} > 300 OR {COPY} < 1").isEmpty()
    rows = with_version(drawn, star, "PRODUCT", COPY)
    assert rows.columns == join_star(star).columns
    assert rows.count() == 50 and rows.exceptAll(join_star(star)).isEmpty()


def test_resends_and_lines_of_a_feed_share_a_shuffle(spark):
    feed = spark.createDataFrame([(1, 1, "insert", 1, 5, 2.0), (2, 2, "insert", 1, 5, 2.0), (3, 3, "update", 1, 5, float("nan"))],
                                 "FEEDOFFSET long, RECEIVEDAT long, CHANGETYPE string, ORDERID long, PRODUCTID long, TOTAL double")
    kept = drop_resends(feed)
    assert sorted(r.FEEDOFFSET for r in kept.collect()) == [1, 3]
    assert "Aggregate" not in below_first_shuffle(kept)


def test_cube_counts_orders_without_a_copy_of_every_line_per_grouping(spark):
    rows = [(1, d("2018-01-05"), "Garden", "North", "Retail", 1.5), (1, d("2018-01-05"), "Kitchen", "North", "Retail", 2.0),
            (2, d("2018-01-06"), "Garden", "North", None, 4.0), (None, d("2018-01-06"), "Garden", "North", "Retail", 8.0)]
    lines = spark.createDataFrame(rows, "ORDERID long, ORDERDATE timestamp_ntz, PRODUCTCATEGORY string, CUSTOMERREGION string, "
                                        "CUSTOMERSEGMENT string, REVENUE double")
    cube = kpi.sales_cube(lines)
    assert "Expand" not in plan(cube)
    found = {tuple(r)[:3]: (r.REVENUE, r.ORDERS) for r in cube.where("MONTHSTART IS NULL").collect()}
    assert found[None, None, None] == found[None, "North", None] == (15.5, 2)
    assert found["Garden", None, None] == (13.5, 2) and found["Garden", None, "Retail"] == (9.5, 1)
    assert found[None, None, "Retail"] == (11.5, 1)


def test_models_are_fitted_to_stored_features(star):
    for found in (learning.customer_clusters(join_star(star), k=2), learning.segment_classifier(join_star(star))):
        assert found.count() == 7 and "Join" not in plan(found)


def test_pairs_are_shuffled_before_they_are_counted(spark, shuffled_joins):
    lines = spark.createDataFrame([(1, 5), (1, 6), (1, 6), (2, 5), (2, 6), (3, 7)], "ORDERID long, PRODUCTID long")
    found = bought_together(lines)
    above = plan(found).split("SortMergeJoin [__order", 1)[0].rsplit("Exchange", 1)[1]
    assert "Aggregate" not in above
    assert found.collect() == [(5, 6, 2, 2 * 3 / 2 / 2)]


def test_forecast_is_fitted_to_stored_months(spark, data_dir):
    assert "Join" not in plan(analytics.monthly_revenue_forecast(spark, f"{data_dir}/sf0.001"))
