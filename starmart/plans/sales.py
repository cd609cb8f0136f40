"""Sales star jobs: publish, load, join, KPIs and sheet reports.

The KPI jobs read the stored star, as a reporting team would after the
nightly publish: :func:`stored_sales_star` publishes the sheet once per
version of the input tables (keyed by their names, sizes and modification
times) and later calls reuse that publish.
"""

from __future__ import annotations

import hashlib
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.dates import convert_date_columns, date_columns, unreadable_date
from starmart.functions.headers import header_collision_table, header_table, normalize_headers, quote
from starmart.functions.money import decimal_sum
from starmart.functions.months import fill_month_gaps, month_label, month_start
from starmart.operators import kpi, profile, sketches, timeline
from starmart.operators.layout import StarSpec, problems_table, routing_table, spec_from_layout
from starmart.operators.star import COPIES, Star, conformed_star, dealt_by_content, join_star, split_star
from starmart.operators.star import dimension_key_conflicts as star_key_conflicts
from starmart.session import new_work_folder, saved, shared_folder
from starmart.sources import hadoopfs, store, tables
from starmart.sources.anonymise import anonymise_inactive

SHEET = "Sales"


def sales_spec(spark: SparkSession, folder: str) -> StarSpec:
    """The star layout of sheet 'Sales' from the folder's layout table."""
    return spec_from_layout(tables.star_layout(spark, folder), SHEET)


def sheet_star(spark: SparkSession, folder: str) -> Star:
    """The star split from the sheet in memory (nothing stored)."""
    return split_star(tables.sales_sheet(spark, folder), sales_spec(spark, folder))


def publish(spark: SparkSession, folder: str, root: str, spec: StarSpec | None = None,
            check_keys: bool = False, after_table=None) -> store.TableList:
    """Read the sheet, normalise headers, split by the layout and store the star."""
    spec = spec or sales_spec(spark, folder)
    star = split_star(tables.sales_sheet(spark, folder), spec)
    return store.publish_star(star, root, check_keys=check_keys, source=_source_id(spark, folder),
                              after_table=after_table)


def publish_readable(wide: DataFrame, spec: StarSpec, root: str) -> store.TableList:
    """Store the star of the rows whose dates can be read, and the distinct other rows in quarantine.

    The rows in quarantine keep all columns and their values as they are, for repair.
    """
    table = normalize_headers(wide)
    bad = F.lit(False)
    for name in date_columns(table.columns):
        if isinstance(table.schema[name].dataType, T.StringType):
            bad = bad | unreadable_date(F.col(quote(name)))
    return store.publish_star(split_star(table.where(~bad), spec), root, quarantine=table.where(bad).distinct())


class PublishStopped(RuntimeError):
    """A publish was stopped part way through."""


def republish_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Publish, stop a second publish part way, check loads, then publish again.

    The second publish is stopped after its first two tables are complete,
    leaving partial output in its own folders.  A load at that point must
    return the first star unchanged; the rerun overwrites the partial
    output and commits.  Returns the load summary after the rerun.
    """
    root = new_work_folder(spark, "republish")
    first = publish(spark, folder, root)

    def stop_after_two(name, written=[]):
        written.append(name)
        if len(written) == 2:
            raise PublishStopped(f"stopped after {written}")

    try:
        publish(spark, folder, root, after_table=stop_after_two)
    except PublishStopped:
        pass
    during = store.read_table_list(spark, root, first.name)
    if during.generation != first.generation or [t.path for t in during.tables] != [t.path for t in first.tables]:
        raise AssertionError("a stopped publish changed what loads see")
    publish(spark, folder, root)
    return store.loaded_summary(store.load_star(spark, root, first.name)).drop("ROLE")


def _source_id(spark: SparkSession, folder: str) -> str:
    parts = [hadoopfs.fingerprint(spark, tables.table_path(folder, t))
             for t in (tables.SALES_SHEET, tables.STAR_LAYOUT)]
    return hashlib.sha1("\n".join(parts).encode()).hexdigest()


_published: dict[tuple[str, str], str] = {}
_lock = threading.Lock()


def stored_sales_star(spark: SparkSession, folder: str) -> tuple[str, str]:
    """Root and dataset name of a stored star of the folder's current sheet.

    Publishes when no star of this exact input version is stored yet.
    """
    source = _source_id(spark, folder)
    root = f"{shared_folder(spark)}/starmart/stars/{source[:20]}"
    name = store.dataset_name(SHEET)
    with _lock:
        if _published.get((root, name)) == source:
            return root, name
        try:
            listing = store.read_table_list(spark, root, name)
            current = listing.source == source
        except FileNotFoundError:
            current = False
        if not current:
            publish(spark, folder, root)
        _published[(root, name)] = source
    return root, name


def merged(spark: SparkSession, folder: str) -> DataFrame:
    """The stored star joined back together: the input of every KPI."""
    root, name = stored_sales_star(spark, folder)
    return join_star(store.load_star(spark, root, name).star)


def kpi_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The stored star joined for KPIs: products only count.

    Lines without a product match every product row without a key.  Counting those
    rows first keeps one row per line, however many there are.
    """
    root, name = stored_sales_star(spark, folder)
    return join_star(store.load_star(spark, root, name).star, counted=("PRODUCT",))


def category_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The stored star joined for KPIs by product category, with products counted per category."""
    root, name = stored_sales_star(spark, folder)
    star = store.load_star(spark, root, name).star
    products = star.dims["PRODUCT"].groupBy("PRODUCTID", "PRODUCTCATEGORY").agg(F.count("*").alias(COPIES))
    return join_star(Star(star.spec, star.fact, star.dims | {"PRODUCT": products}))


# --- storage jobs -----------------------------------------------------------

def publish_sales_star(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the star into a fresh folder; one row per stored table."""
    root = new_work_folder(spark, "publish")
    return store.summary(spark, publish(spark, folder, root))


def load_sales_star(spark: SparkSession, folder: str) -> DataFrame:
    """Load the stored star; one row per loaded table with its role."""
    root, name = stored_sales_star(spark, folder)
    return store.loaded_summary(store.load_star(spark, root, name))


def merged_sales_table(spark: SparkSession, folder: str) -> DataFrame:
    return merged(spark, folder)


def partial_star_join(spark: SparkSession, folder: str) -> DataFrame:
    """The stored fact joined to the customer and order dimensions only."""
    root, name = stored_sales_star(spark, folder)
    return join_star(store.load_star(spark, root, name).star, only=["CUSTOMER", "ORDER"])


def publish_fewer_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the full layout, republish without ORDER, and load the result."""
    root = new_work_folder(spark, "fewer")
    spec = sales_spec(spark, folder)
    publish(spark, folder, root, spec)
    publish(spark, folder, root, spec.without("ORDER"))
    return store.loaded_summary(store.load_star(spark, root, spec.name))


def conformed_sales_star(spark: SparkSession, folder: str) -> DataFrame:
    """Store a star with one row per dimension key, load it and join it: one row per stored fact row."""
    root = new_work_folder(spark, "conformed")
    star = conformed_star(tables.sales_sheet(spark, folder), sales_spec(spark, folder))
    listing = store.publish_star(star, root)
    return join_star(store.load_star(spark, root, listing.name).star)


def anonymise_inactive_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Store a star with one row per dimension key, remove the identity of customers without orders for a year, and join it."""
    root = new_work_folder(spark, "anonymised")
    star = conformed_star(tables.sales_sheet(spark, folder), sales_spec(spark, folder))
    listing = store.publish_star(star, root)
    left = anonymise_inactive(spark, root, listing.name)
    if left:
        raise RuntimeError(f"earlier tables still hold customers' identities: {left}")
    return join_star(store.load_star(spark, root, listing.name).star)


def orders_open_together(spark: SparkSession, folder: str) -> DataFrame:
    """Every order that was open for a time, with how many others of its customer were open then, and the next of them."""
    sheet = convert_date_columns(normalize_headers(tables.sales_sheet(spark, folder)))
    orders = (sheet.groupBy("CUSTOMERID", "ORDERID").agg(F.min("ORDERDATE").alias("OPENFROM"), F.max("DELIVERYDATE").alias("OPENTO"))
              .where("OPENFROM <= OPENTO"))
    return timeline.open_together(orders, "CUSTOMERID", "ORDERID", "OPENFROM", "OPENTO").withColumnsRenamed(
        {"OTHERS": "OTHERSOPEN", "NEXT": "NEXTORDERID"})


def revenue_before_each_order(spark: SparkSession, folder: str) -> DataFrame:
    """Every order with the number and revenue of its customer's orders in the 90 days before."""
    orders = (conformed_sales_star(spark, folder).where("ORDERDATE IS NOT NULL").groupBy("CUSTOMERID", "ORDERID")
              .agg(F.min("ORDERDATE").alias("ORDERDATE"), F.coalesce(decimal_sum(F.col("REVENUE")), F.lit(0)).alias("REVENUE")))
    found = timeline.trailing_sums(orders, "CUSTOMERID", "ORDERID", "ORDERDATE", 90,
                                   {"ORDERS90": F.lit(1).cast("bigint"), "REVENUE90": F.col("REVENUE")})
    return found.withColumn("REVENUE90", F.col("REVENUE90").cast("double"))


def active_customers_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Active customers and median line revenue of the last 7, 30 and 90 days, from stored daily summaries."""
    summaries = saved(sketches.daily_summaries(conformed_sales_star(spark, folder)), "daily-summaries")
    return sketches.trailing_estimates(summaries)


def sales_kpi_report(spark: SparkSession, folder: str) -> DataFrame:
    """Publish, reload, join and compute the six KPIs in one stacked table."""
    root = new_work_folder(spark, "report")
    listing = publish(spark, folder, root)
    joined = join_star(store.load_star(spark, root, listing.name).star, counted=("PRODUCT",))
    return kpi.kpi_report(joined)


# --- KPIs over the stored star ---------------------------------------------

def revenue_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return kpi.revenue_by_month(kpi_lines(spark, folder))


def orders_per_month(spark: SparkSession, folder: str) -> DataFrame:
    return kpi.orders_per_month(kpi_lines(spark, folder))


def running_avg_order_volume(spark: SparkSession, folder: str) -> DataFrame:
    return kpi.running_avg_order_volume(kpi_lines(spark, folder))


def revenue_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    return kpi.revenue_by_segment(kpi_lines(spark, folder))


def customer_lifetime_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return kpi.customer_lifetime_revenue(kpi_lines(spark, folder))


def customer_lifetime_volume(spark: SparkSession, folder: str) -> DataFrame:
    return kpi.customer_lifetime_volume(kpi_lines(spark, folder))


def top_customers_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return kpi.top_customers(kpi_lines(spark, folder), 10, "lifetime revenue")


def top_customers_by_volume(spark: SparkSession, folder: str) -> DataFrame:
    return kpi.top_customers(kpi_lines(spark, folder), 10, "lifetime order volume")


def segment_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return kpi.segment_ranking(kpi_lines(spark, folder))


def revenue_by_month_2017(spark: SparkSession, folder: str) -> DataFrame:
    return kpi.revenue_by_month_in(kpi_lines(spark, folder), "2017-01-01 00:00:00", "2018-01-01 00:00:00")


def revenue_by_segment_and_month(spark: SparkSession, folder: str) -> DataFrame:
    return kpi.revenue_by_segment_and_month(kpi_lines(spark, folder))


def distinct_orders_per_month(spark: SparkSession, folder: str) -> DataFrame:
    return kpi.distinct_orders_per_month(kpi_lines(spark, folder))


def average_order_value_per_month(spark: SparkSession, folder: str) -> DataFrame:
    return kpi.average_order_value_per_month(kpi_lines(spark, folder))


def top_customers_per_segment(spark: SparkSession, folder: str) -> DataFrame:
    return kpi.top_customers_per_segment(kpi_lines(spark, folder))


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    return kpi.sales_cube(category_lines(spark, folder))


def null_group_keys(spark: SparkSession, folder: str) -> DataFrame:
    return kpi.null_group_keys(kpi_lines(spark, folder))


# --- splitting the sheet ----------------------------------------------------

def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return sheet_star(spark, folder).dims["PRODUCT"]


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return sheet_star(spark, folder).dims["CUSTOMER"]


def dim_order(spark: SparkSession, folder: str) -> DataFrame:
    return sheet_star(spark, folder).dims["ORDER"]


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    return sheet_star(spark, folder).fact


def dimension_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return star_key_conflicts(sheet_star(spark, folder))


def star_round_trip_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the split-and-join added ('extra') or lost ('missing') versus the sheet."""
    root, name = stored_sales_star(spark, folder)
    sheet = convert_date_columns(normalize_headers(distinct_rows(spark, folder)))
    return profile.join_difference(store.load_star(spark, root, name).star, sheet)


# --- headers, layout and routing -------------------------------------------

def normalize_headers_table(spark: SparkSession, folder: str) -> DataFrame:
    return header_table(spark, tables.sales_sheet(spark, folder).columns)


def header_collisions(spark: SparkSession, folder: str) -> DataFrame:
    return header_collision_table(spark, tables.sales_sheet(spark, folder).columns)


def column_routing(spark: SparkSession, folder: str) -> DataFrame:
    columns = normalize_headers(tables.sales_sheet(spark, folder)).columns
    return routing_table(spark, columns, sales_spec(spark, folder))


def validate_star_layout(spark: SparkSession, folder: str) -> DataFrame:
    return problems_table(spark, tables.sales_sheet(spark, folder).columns, sales_spec(spark, folder))


# --- sheet reports ----------------------------------------------------------

def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    return dealt_by_content(tables.sales_sheet(spark, folder)).distinct()


def parquet_dedup_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write the sheet's distinct rows to a fresh target and read them back."""
    target = new_work_folder(spark, "dedup-sink")
    return store.write_distinct_parquet(tables.sales_sheet(spark, folder), target)


def convert_date_columns_job(spark: SparkSession, folder: str) -> DataFrame:
    return convert_date_columns(normalize_headers(tables.sales_sheet(spark, folder)))


def month_label_job(spark: SparkSession, folder: str) -> DataFrame:
    """MONTHSTART, MONTH for each calendar month with an order date."""
    dates = tables.sales_sheet(spark, folder).select(F.col("OrderDate"))
    months = dates.where(F.col("OrderDate").isNotNull()) \
        .select(month_start(F.col("OrderDate")).alias("MONTHSTART")).distinct()
    return months.select("MONTHSTART", month_label(F.col("MONTHSTART")).alias("MONTH")).orderBy("MONTHSTART")


def month_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """MONTHSTART, LINES, FILLED: sheet lines per month with empty months as 0."""
    sheet = tables.sales_sheet(spark, folder)
    monthly = sheet.where(F.col("OrderDate").isNotNull()) \
        .groupBy(month_start(F.col("OrderDate")).alias("MONTHSTART")).agg(F.count(F.lit(1)).alias("LINES"))
    return fill_month_gaps(monthly, "MONTHSTART", {"LINES": F.col("LINES")}, filled_flag="FILLED") \
        .orderBy("MONTHSTART")


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profile.column_profile(tables.sales_sheet(spark, folder))


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    return profile.preview_rows(tables.sales_sheet(spark, folder), 5)


def duplicate_line_report(spark: SparkSession, folder: str) -> DataFrame:
    return profile.duplicate_line_report(tables.sales_sheet(spark, folder))


def customer_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    variants = profile.name_variants(tables.sales_sheet(spark, folder), "CustomerID", "CustomerName")
    return variants.select(F.col("ID").alias("CUSTOMERID"), "NAMES", "NAMECOUNT")


def date_text_layouts(spark: SparkSession, folder: str) -> DataFrame:
    return profile.date_text_layouts(tables.sales_sheet(spark, folder), "DeliveryDate")
