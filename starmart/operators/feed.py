"""Change feed of order lines: resends, current state and upserts.

Feed rows carry FEEDOFFSET (unique, increasing with arrival), RECEIVEDAT
and CHANGETYPE ('insert', 'update' or 'delete') for the order line
(ORDERID, PRODUCTID), plus the line's sheet fields.  Rows are taken in
order of RECEIVEDAT, then FEEDOFFSET.

* A *resend* equals an earlier row in every column except FEEDOFFSET and
  RECEIVEDAT; it is ignored.
* For each line the last remaining row decides: a delete removes it, an
  insert or update makes that row the line's only current version.

Both steps are aggregations (the earliest arrival per content, the latest
row per line) planned with partial aggregation before the shuffle; a
line's rows are few, and no window sorts large groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.headers import quote

OFFSET = "FEEDOFFSET"
RECEIVED = "RECEIVEDAT"
CHANGE = "CHANGETYPE"
LINE_KEY = ("ORDERID", "PRODUCTID")

FACT_COLUMNS = ("PRODUCTID", "ORDERID", "ORDERPRIORITY", "ORDERQUANTITY", "DISCOUNT", "SHIPPINGPRICE",
                "TOTAL", "TOTALAFTERDISCOUNT", "BOXSIZE", "SHIPPINGCOST", "BOXCOST", "DELIVERYDATE",
                "CUSTOMERID", "REVENUE")
PRODUCT_COLUMNS = ("UNITPRICE", "PRODUCTID", "PRODUCTNAME", "PRODUCTCATEGORY", "PRODUCTBASEMARGIN")
CUSTOMER_COLUMNS = ("CUSTOMERID", "CUSTOMERNAME", "CUSTOMERREGION", "CUSTOMERSEGMENT")
ORDER_COLUMNS = ("ORDERID", "ORDERDATE")
#: Feed columns in the order of the joined star: fact, then dimension attributes.
LINE_COLUMNS = FACT_COLUMNS + ("UNITPRICE", "PRODUCTNAME", "PRODUCTCATEGORY", "PRODUCTBASEMARGIN",
                               "CUSTOMERNAME", "CUSTOMERREGION", "CUSTOMERSEGMENT", "ORDERDATE")
FEED_COLUMNS = (OFFSET, RECEIVED, CHANGE) + LINE_COLUMNS


def in_line_order(feed: DataFrame) -> DataFrame:
    """Feed columns in the order FEEDOFFSET, RECEIVEDAT, CHANGETYPE, then the star's."""
    return feed.select(*[F.col(quote(c)) for c in FEED_COLUMNS])


def content_columns(feed: DataFrame) -> list[str]:
    return [c for c in feed.columns if c not in (OFFSET, RECEIVED)]


def drop_resends(feed: DataFrame) -> DataFrame:
    """Keep the first arrival of every distinct content (nulls and NaN equal)."""
    content = content_columns(feed)
    if not feed.isStreaming and set(LINE_KEY) <= set(content):
        feed = feed.repartition(*LINE_KEY)  # also serves later steps that group by line
    firsts = feed.groupBy(*[F.col(quote(c)) for c in content]).agg(
        F.min(F.struct(F.col(RECEIVED), F.col(OFFSET))).alias("__first"))
    return firsts.select(*[F.col(quote(c)) for c in content],
                         F.col(f"__first.{RECEIVED}").alias(RECEIVED),
                         F.col(f"__first.{OFFSET}").alias(OFFSET)) \
        .select(*[F.col(quote(c)) for c in feed.columns])


def first_arrivals(feed: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """The rows of :func:`drop_resends` with the line's key, the arrival and ``columns`` only.

    The contents of a line are told apart by a 64-bit hash, so a stream's state holds a short row for each of them.
    """
    content = [F.col(quote(c)) for c in content_columns(feed)]
    # The hash passes over nulls, so it also takes in where they are.
    told = F.xxhash64(*content, *[c.isNull() for c in content]).alias("__content")
    firsts = feed.groupBy(*LINE_KEY, told).agg(F.min(F.struct(RECEIVED, OFFSET, *[F.col(quote(c)) for c in columns])).alias("__first"))
    return firsts.select(*LINE_KEY, "__first.*")


def deciding_rows(feed: DataFrame) -> DataFrame:
    """The last non-resend row of every line, deletes included."""
    kept = drop_resends(feed)
    others = [c for c in kept.columns if c not in (RECEIVED, OFFSET) + LINE_KEY]
    last = kept.groupBy(*LINE_KEY).agg(
        F.max(F.struct(F.col(RECEIVED), F.col(OFFSET), *[F.col(quote(c)) for c in others])).alias("__last"))
    return last.select(*LINE_KEY, "__last.*").select(*[F.col(quote(c)) for c in feed.columns])


def current_lines(feed: DataFrame) -> DataFrame:
    """One row per line whose deciding row is an insert or update."""
    return in_line_order(deciding_rows(feed).where(F.col(CHANGE) != "delete"))


def merge_into_fact(fact: DataFrame, feed: DataFrame) -> DataFrame:
    """The stored fact after applying the feed.

    Stored rows of lines the feed never names stay unchanged (a null
    PRODUCTID never matches); every line with a current version contributes
    exactly that version's values of the fact's own columns (null where the feed has none); deleted lines disappear.  The feed's
    line keys are far fewer than fact rows, so the anti join broadcasts them
    when small and shuffles both sides otherwise.
    """
    named = feed.select(*LINE_KEY).distinct()
    kept = fact.join(named, list(LINE_KEY), "left_anti")
    columns = [c for c in FACT_COLUMNS if c in fact.columns]
    columns += [c for c in fact.columns if c not in columns]
    given = {c: F.col(quote(c)) if c in feed.columns else F.lit(None) for c in columns}
    changed = current_lines(feed).select(*[given[c].cast(fact.schema[c].dataType).alias(c) for c in columns])
    return kept.select(*[F.col(quote(c)) for c in columns]).unionByName(changed)


def updated_lines(lines: DataFrame, feed: DataFrame) -> DataFrame:
    """Joined sales lines after the feed: those that it never names, and its current lines, with the same columns."""
    kept = lines.join(feed.select(*LINE_KEY).distinct(), list(LINE_KEY), "left_anti")
    columns = [F.col(quote(c)) for c in lines.columns]
    return kept.select(*columns).unionByName(current_lines(feed).select(*columns))


def latest_attributes(current: DataFrame, key: str, columns: tuple[str, ...]) -> DataFrame:
    """Per ``key``, the attribute values of its latest current line."""
    rest = [c for c in columns if c != key]
    latest = current.groupBy(key).agg(
        F.max(F.struct(F.col(RECEIVED), F.col(OFFSET), *[F.col(c) for c in rest])).alias("__l"))
    return latest.select(*[F.col(key) if c == key else F.col(f"__l.{c}").alias(c) for c in columns])


def upsert_dimension(stored: DataFrame, current: DataFrame, key: str, columns: tuple[str, ...]) -> DataFrame:
    """Replace every stored row of a key named by current lines with its latest attributes.

    Null feed values overwrite; stored rows of other keys (attribute
    conflicts and a null key included) stay as they are.
    """
    latest = latest_attributes(current, key, columns)
    latest = latest.select(*[F.col(c).cast(stored.schema[c].dataType) for c in columns])
    kept = stored.join(latest.select(key), key, "left_anti").select(*columns)
    return kept.unionByName(latest)


def upsert_products(stored: DataFrame, feed: DataFrame) -> DataFrame:
    return upsert_dimension(stored, current_lines(feed), "PRODUCTID", PRODUCT_COLUMNS)


def upsert_customers(stored: DataFrame, feed: DataFrame) -> DataFrame:
    return upsert_dimension(stored, current_lines(feed), "CUSTOMERID", CUSTOMER_COLUMNS)


def upsert_orders(stored: DataFrame, feed: DataFrame) -> DataFrame:
    return upsert_dimension(stored, current_lines(feed), "ORDERID", ORDER_COLUMNS)


def unknown_keys(current: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Current lines whose customer or product is missing from the dimensions.

    FEEDOFFSET, ORDERID, PRODUCTID, CUSTOMERID, MISSING ('customer',
    'product' or 'both'); a null key matches a null key.
    """
    cust = customers.select(F.col("CUSTOMERID").alias("__c")).distinct().withColumn("__hasc", F.lit(True))
    prod = products.select(F.col("PRODUCTID").alias("__p")).distinct().withColumn("__hasp", F.lit(True))
    flagged = (current.select(OFFSET, "ORDERID", "PRODUCTID", "CUSTOMERID")
               .join(cust, F.col("CUSTOMERID").eqNullSafe(F.col("__c")), "left")
               .join(prod, F.col("PRODUCTID").eqNullSafe(F.col("__p")), "left"))
    no_c = F.col("__hasc").isNull()
    no_p = F.col("__hasp").isNull()
    return flagged.where(no_c | no_p).select(
        OFFSET, "ORDERID", "PRODUCTID", "CUSTOMERID",
        F.when(no_c & no_p, "both").when(no_c, "customer").otherwise("product").alias("MISSING"))
