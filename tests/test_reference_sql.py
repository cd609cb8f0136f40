"""Jobs against their reference SQL (DuckDB) on the sf0.01 tables."""

import math
import os

import duckdb
import pytest

from starmart.plans import analytics, feed, feed_sql, sales, sales_sql

CASES = [
    (sales.revenue_by_month, sales_sql.REVENUE_BY_MONTH),
    (sales.orders_per_month, sales_sql.ORDERS_PER_MONTH),
    (sales.running_avg_order_volume, sales_sql.RUNNING_AVG_ORDER_VOLUME),
    (sales.revenue_by_segment, sales_sql.REVENUE_BY_SEGMENT),
    (sales.top_customers_by_revenue, sales_sql.TOP_CUSTOMERS_BY_REVENUE),
    (sales.top_customers_by_volume, sales_sql.TOP_CUSTOMERS_BY_VOLUME),
    (sales.customer_lifetime_revenue, sales_sql.CUSTOMER_LIFETIME_REVENUE),
    (sales.segment_ranking, sales_sql.SEGMENT_RANKING),
    (sales.revenue_by_month_2017, sales_sql.REVENUE_BY_MONTH_2017),
    (sales.revenue_by_segment_and_month, sales_sql.REVENUE_BY_SEGMENT_AND_MONTH),
    (sales.distinct_orders_per_month, sales_sql.DISTINCT_ORDERS_PER_MONTH),
    (sales.average_order_value_per_month, sales_sql.AVERAGE_ORDER_VALUE_PER_MONTH),
    (sales.top_customers_per_segment, sales_sql.TOP_CUSTOMERS_PER_SEGMENT),
    (sales.sales_cube, sales_sql.SALES_CUBE),
    (analytics.customer_cohort_retention, sales_sql.CUSTOMER_COHORT_RETENTION),
    (analytics.products_bought_together, sales_sql.PRODUCTS_BOUGHT_TOGETHER),
    (sales.null_group_keys, sales_sql.NULL_GROUP_KEYS),
    (sales.dim_product, sales_sql.DIM_PRODUCT),
    (sales.fact_sales, sales_sql.FACT_SALES),
    (sales.dimension_key_conflicts, sales_sql.DIMENSION_KEY_CONFLICTS),
    (sales.column_profile, sales_sql.COLUMN_PROFILE),
    (sales.preview_rows, sales_sql.PREVIEW_ROWS),
    (sales.duplicate_line_report, sales_sql.DUPLICATE_LINE_REPORT),
    (sales.customer_name_variants, sales_sql.CUSTOMER_NAME_VARIANTS),
    (sales.date_text_layouts, sales_sql.DATE_TEXT_LAYOUTS),
    (sales.month_gap_fill, sales_sql.MONTH_GAP_FILL),
    (feed.feed_current_lines, feed_sql.FEED_CURRENT_LINES),
    (feed.feed_upsert_fact, feed_sql.FEED_UPSERT_FACT),
    (feed.feed_upsert_customers, feed_sql.FEED_UPSERT_CUSTOMERS),
    (feed.feed_unknown_keys, feed_sql.FEED_UNKNOWN_KEYS),
]


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _sorted(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows),
                  key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in ("sales_sheet", "sales_feed", "star_layout"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, folder, duck, job, sql):
    df = job(spark, folder)
    res = duck.execute(sql)
    assert df.columns == [d[0] for d in res.description]
    assert _sorted(df.collect()) == _sorted(res.fetchall())


def test_ordered_outputs(spark, folder):
    months = [r.MONTHSTART for r in sales.revenue_by_month(spark, folder).collect()]
    assert months == sorted(months)
    segs = [r.REVENUE for r in sales.revenue_by_segment(spark, folder).collect()]
    assert segs == sorted(segs, reverse=True)
    ranks = [r.POSITION for r in sales.segment_ranking(spark, folder).collect()]
    assert ranks == list(range(1, len(ranks) + 1))
