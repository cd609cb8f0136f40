"""Approximate, sampled and learned results against exact computations."""

import math
import os

import pytest
from pyspark.sql import functions as F

from starmart.functions.months import month_start
from starmart.operators import identity, learning, sampling
from starmart.plans import analytics, sales


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_approx_distinct_within_bound(spark, folder):
    joined = sales.merged(spark, folder).where(F.col("ORDERDATE").isNotNull())
    exact = {r.M: r.N for r in joined.groupBy(month_start(F.col("ORDERDATE")).alias("M"))
             .agg(F.countDistinct("CUSTOMERID").alias("N")).collect()}
    for r in analytics.approx_distinct_customers_per_month(spark, folder).collect():
        assert abs(r.CUSTOMERS - exact[r.MONTHSTART]) <= 0.05 * exact[r.MONTHSTART]


def test_quantile_ranks_within_bound(spark, folder):
    joined = sales.merged(spark, folder)
    rev = joined.where(F.col("CUSTOMERSEGMENT").isNotNull() & F.col("REVENUE").isNotNull()
                       & ~F.isnan("REVENUE")).select("CUSTOMERSEGMENT", "REVENUE").collect()
    by_seg = {}
    for r in rev:
        by_seg.setdefault(r.CUSTOMERSEGMENT, []).append(r.REVENUE)
    for r in analytics.approx_revenue_quantiles_by_segment(spark, folder).collect():
        values = sorted(by_seg[r.CUSTOMERSEGMENT])
        n = len(values)
        for q, got in ((0.5, r.P50), (0.9, r.P90), (0.99, r.P99)):
            target = math.ceil(q * n)
            lo = values.index(got) + 1
            hi = n - values[::-1].index(got)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
        assert r.P50 <= r.P90 <= r.P99


def test_heavy_hitters(spark, folder):
    joined = sales.merged(spark, folder).where(F.col("CUSTOMERID").isNotNull())
    total = joined.count()
    exact = {r.CUSTOMERID: r.N for r in joined.groupBy("CUSTOMERID").agg(F.count(F.lit(1)).alias("N")).collect()}
    got = {r.CUSTOMERID: r.LINES for r in analytics.approx_top_customers_by_volume(spark, folder).collect()}
    for cid, n in exact.items():
        if n >= 0.01 * total:
            assert cid in got
    for cid, est in got.items():
        assert exact[cid] >= 0.005 * total
        assert abs(est - exact[cid]) <= 0.001 * total


def test_stratified_sample_counts(spark, folder):
    joined = sales.merged(spark, folder).where(F.col("ORDERDATE").isNotNull())
    sizes = {r.M: r.N for r in joined.groupBy(month_start(F.col("ORDERDATE")).alias("M"))
             .agg(F.count(F.lit(1)).alias("N")).collect()}
    sample = analytics.stratified_sample_lines(spark, folder)
    counts = {r.M: r.N for r in sample.groupBy(month_start(F.col("ORDERDATE")).alias("M"))
              .agg(F.count(F.lit(1)).alias("N")).collect()}
    assert counts == {m: min(100, n) for m, n in sizes.items()}
    assert sample.exceptAll(joined).count() == 0
    again = analytics.stratified_sample_lines(spark, folder)
    assert again.exceptAll(sample).count() == 0


def test_small_strata_and_zero(spark):
    df = spark.createDataFrame([(i % 3, i) for i in range(50)], "G int, V int")
    out = sampling.stratified_sample(df, F.col("G"), 5, seed=1)
    assert sorted(r.N for r in out.groupBy("G").agg(F.count(F.lit(1)).alias("N")).collect()) == [5, 5, 5]
    assert sampling.stratified_sample(df, F.col("G"), 0, seed=1).count() == 0


def test_identity_components_against_brute_force(spark):
    # made-up customer names, including chains, case and accent variants
    rows = [(1, "Ann"), (2, " ann "), (2, "Bea"), (3, "BEA"), (4, "Cy"), (5, None), (6, ""), (7, "Café"),
            (8, "café"), (9, "Dee"), (10, "dee"), (10, "Eve"), (11, "eve"), (12, "Zed")]
    df = spark.createDataFrame(rows, "CustomerID long, CustomerName string")
    got = {r.CUSTOMERID: r.GROUPID for r in identity.resolve_identities(df, "CustomerID", "CustomerName").collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 7, 9: 9, 10: 9, 11: 9, 12: 12}


def test_segment_classifier_beats_chance(spark, folder):
    pred = analytics.segment_classifier(spark, folder)
    rows = pred.where("HELDOUT").collect()
    assert rows
    labels = {r.SEGMENT for r in pred.collect()}
    assert {r.PREDICTED for r in rows} <= labels
    accuracy = sum(r.SEGMENT == r.PREDICTED for r in rows) / len(rows)
    assert accuracy >= 1.0 / len(labels)


def test_forecast_shape(spark, folder):
    out = analytics.monthly_revenue_forecast(spark, folder).collect()
    assert sum(r.REVENUE is None for r in out) == 6
    assert all(r.FORECAST is not None and math.isfinite(r.FORECAST) for r in out)


def test_counted_products_give_the_same_customer_features(spark, data_dir):
    small = os.path.join(data_dir, "sf0.001")
    whole, counted = (sorted(map(tuple, learning.customer_features(lines(spark, small)).collect())) for lines in (sales.merged, sales.kpi_lines))
    assert whole == counted
    clusters = analytics.customer_clusters(spark, small).collect()
    assert sorted(r.CUSTOMERID for r in clusters) == [row[0] for row in counted]
    assert {r.CLUSTER for r in clusters} == {0, 1, 2, 3}
