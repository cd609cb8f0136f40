"""Change-feed jobs: current lines, upserts and the incremental republish."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.headers import normalize_headers
from starmart.operators import customers, kpi
from starmart.operators import feed as ops
from starmart.operators.star import conformed_star, distinct_rows, join_star, split_star
from starmart.operators.timeline import as_of_join
from starmart.plans import sales
from starmart.plans.workbooks import SALES_COLUMNS
from starmart.session import new_work_folder, saved
from starmart.sources import store, tables
from starmart.sources.monthly import MonthlySales
from starmart.sources.totals import MonthlyTotals
from starmart.sources.workbooks import decode_workbooks


def _stored(spark: SparkSession, folder: str) -> store.LoadedStar:
    root, name = sales.stored_sales_star(spark, folder)
    return store.load_star(spark, root, name)


def feed_dedup_resends(spark: SparkSession, folder: str) -> DataFrame:
    return ops.in_line_order(ops.drop_resends(tables.sales_feed(spark, folder)))


def feed_current_lines(spark: SparkSession, folder: str) -> DataFrame:
    return ops.current_lines(tables.sales_feed(spark, folder))


def _branch(spark: SparkSession, folder: str) -> tuple[str, str]:
    """A star of its own on the files of the published one, for jobs that change it."""
    root, name = sales.stored_sales_star(spark, folder)
    own = new_work_folder(spark, "star-branch")
    store.branch_star(spark, root, name, own)
    return own, name


def feed_upsert_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the feed into the stored fact and load it (dates converted on load)."""
    root, name = _branch(spark, folder)
    store.merge_feed(spark, root, name, tables.sales_feed(spark, folder), "sales_feed")
    return store.load_star(spark, root, name).star.fact


def feed_upsert_customers(spark: SparkSession, folder: str) -> DataFrame:
    return ops.upsert_customers(sales.sheet_star(spark, folder).dims["CUSTOMER"],
                                tables.sales_feed(spark, folder))


def feed_upsert_products(spark: SparkSession, folder: str) -> DataFrame:
    return ops.upsert_products(sales.sheet_star(spark, folder).dims["PRODUCT"],
                               tables.sales_feed(spark, folder))


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Versions of customer attributes: the sheet's commonest first, then the feed's changes."""
    star = conformed_star(tables.sales_sheet(spark, folder), sales.sales_spec(spark, folder))
    return customers.attribute_history(star.dims["CUSTOMER"], tables.sales_feed(spark, folder))


def sales_as_customers_stood(spark: SparkSession, folder: str) -> DataFrame:
    """Every current sales line with its customer's name, region and segment at the time of the order."""
    lines = ops.updated_lines(sales.conformed_sales_star(spark, folder), tables.sales_feed(spark, folder))
    lines = lines.select("ORDERID", "PRODUCTID", "CUSTOMERID", "ORDERDATE", "REVENUE")
    return as_of_join(lines, customer_history(spark, folder), "CUSTOMERID", "ORDERDATE", "VALIDFROM",
                      ["VERSION", *customers.ATTRIBUTES], latest="VERSION")


def revenue_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and lines of every month as they stood after each day of the feed."""
    totals = MonthlyTotals(spark, new_work_folder(spark, "monthly-totals"))
    totals.start(sales.conformed_sales_star(spark, folder))
    totals.apply(tables.sales_feed(spark, folder))
    return totals.restatements()


def all_sources_kpi_report(spark: SparkSession, folder: str) -> DataFrame:
    """The six KPIs over one star of the sheet, all landing workbooks and the feed.

    Workbooks that can't be read are listed in the star's table of rejected files.
    """
    root, spec = new_work_folder(spark, "all-sources"), sales.sales_spec(spark, folder)
    decoded = decode_workbooks(tables.workbook_files(spark, folder), sales.SHEET, SALES_COLUMNS)
    sheet = normalize_headers(tables.sales_sheet(spark, folder))
    sheet = sheet.unionByName(decoded.rows().drop("SOURCEPATH", "SHEETROW"))
    listing = store.add_rows(split_star(sheet, spec), root, decoded.rejected(without_sheet=True))
    apply_feed(spark, root, listing.name, tables.sales_feed(spark, folder), "sales_feed")
    return kpi.kpi_report(join_star(store.load_star(spark, root, listing.name).star, counted=("PRODUCT",)))


def publish_sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Store the joined sales by month, apply the feed, and list what it did to each month."""
    stored = MonthlySales(spark, new_work_folder(spark, "sales-by-month"))
    stored.publish(sales.conformed_sales_star(spark, folder))
    return stored.apply(tables.sales_feed(spark, folder))


def feed_unknown_keys(spark: SparkSession, folder: str) -> DataFrame:
    loaded = _stored(spark, folder).star
    return ops.unknown_keys(ops.current_lines(tables.sales_feed(spark, folder)),
                            loaded.dims["CUSTOMER"], loaded.dims["PRODUCT"])


def apply_feed(spark: SparkSession, root: str, name: str, feed: DataFrame, label: str) -> store.TableList:
    """Apply a change feed to a stored star, once per ``label``.

    Dimensions are written anew with the latest attributes; the fact keeps its base files and gets
    the feed's rows beside them.  The new table list is committed last, so readers switch
    from the old star to the new one at once.
    """
    loaded = store.load_star(spark, root, name)
    star, listing = loaded.star, loaded.listing
    if any(label in t.changes for t in listing.tables):
        return listing
    lines = saved(ops.current_lines(feed), "current-lines")
    new_tables = []
    for t in listing.tables:
        if t.role == "fact":
            new_tables.append(store.with_changes(spark, root, name, t, feed, label))
        elif t.role == "dimension" and set(t.columns) <= set(ops.FEED_COLUMNS):
            updated = ops.upsert_dimension(star.dims[t.dimension], lines, star.spec.key_of(t.dimension),
                                           tuple(t.columns))
            new_tables.append((t.name, "dimension", t.dimension, distinct_rows(updated)))
        else:
            new_tables.append(t)
    return store.write_tables(spark, root, name, new_tables, listing.source, listing.pinned)


def _republished(spark: SparkSession, folder: str) -> tuple[str, store.TableList]:
    root, name = _branch(spark, folder)
    return root, apply_feed(spark, root, name, tables.sales_feed(spark, folder), "sales_feed")


def feed_incremental_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Take the published star, apply the feed and republish; one row per stored table."""
    _, listing = _republished(spark, folder)
    return store.summary(spark, listing)


def read_star_across_republishes(spark: SparkSession, folder: str) -> DataFrame:
    """What two readers find while stars are published over each other: READER, TABLENAME, ROLE, COLUMNS, ROWCOUNT.

    ``before`` opens the first star and reads it after two more publishes; ``after`` opens the last.  In between, what
    nobody reads any more is deleted.
    """
    root, spec = new_work_folder(spark, "republished"), sales.sales_spec(spark, folder)
    sales.publish(spark, folder, root, spec)
    before = store.load_star(spark, root, spec.name)
    apply_feed(spark, root, spec.name, tables.sales_feed(spark, folder), "sales_feed")
    sales.publish(spark, folder, root, spec.without("ORDER"))
    store.remove_replaced(spark, root, spec.name, after=dt.timedelta(hours=1))  # the reader is not done yet
    found = store.counted_summary(before, "before")
    store.remove_replaced(spark, root, spec.name, after=dt.timedelta(0))
    return found.unionByName(store.counted_summary(store.load_star(spark, root, spec.name), "after"))


def _current_star_joined(spark: SparkSession, folder: str) -> DataFrame:
    root, listing = _republished(spark, folder)
    return join_star(store.load_star(spark, root, listing.name).star, counted=("PRODUCT",))


def current_revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return kpi.revenue_by_month(_current_star_joined(spark, folder))


def current_top_customers_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return kpi.top_customers(_current_star_joined(spark, folder), 10, "lifetime revenue")
