"""Analytic jobs over the joined star: sketches, sampling, identities, learning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.months import month_start
from starmart.operators import baskets, customers, identity, kpi, learning, sampling, sketches
from starmart.operators.star import join_star, with_version
from starmart.plans import sales
from starmart.session import saved
from starmart.sources import store, tables


def approx_distinct_customers_per_month(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_per_month(sales.kpi_lines(spark, folder), "CUSTOMERID", "CUSTOMERS")


def approx_distinct_orders_per_month(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_per_month(sales.kpi_lines(spark, folder), "ORDERID", "ORDERS")


def approx_revenue_quantiles_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.revenue_quantiles_by_segment(sales.kpi_lines(spark, folder))


def approx_top_customers_by_volume(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_heavy_hitters(sales.kpi_lines(spark, folder), "CUSTOMERID", share=0.01)


def stratified_sample_lines(spark: SparkSession, folder: str, k: int = 100, seed: int = 7) -> DataFrame:
    """Up to ``k`` rows of the joined star from each month.

    Products are only counted while rows are drawn, and joined to the lines that were."""
    star = store.load_star(spark, *sales.stored_sales_star(spark, folder)).star
    lines = join_star(star, counted=("PRODUCT",))
    drawn = sampling.stratified_sample(lines, month_start(F.col("ORDERDATE")), k, seed)
    return with_version(drawn, star, "PRODUCT", sampling.COPY)


def customer_identity_resolution(spark: SparkSession, folder: str) -> DataFrame:
    return identity.resolve_identities(tables.sales_sheet(spark, folder), "CustomerID", "CustomerName")


def customer_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return learning.customer_clusters(sales.kpi_lines(spark, folder))


def segment_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return learning.segment_classifier(sales.kpi_lines(spark, folder))


def _monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue by month, and whether the month has orders; stored, since fitting reads it many times."""
    return saved(kpi.monthly_series(sales.kpi_lines(spark, folder)), "monthly-revenue")


def monthly_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return learning.revenue_forecast(_monthly_revenue(spark, folder), horizon=6)


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    return learning.forecast_backtest(_monthly_revenue(spark, folder))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return customers.cohort_retention(sales.kpi_lines(spark, folder))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    return baskets.bought_together(tables.sales_sheet(spark, folder), "OrderID", "ProductID")
