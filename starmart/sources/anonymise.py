"""Remove the identity of inactive customers from a stored star.

Every inactive customer gets a new random id in all tables, and loses the name.  All other
values stay, so no sales figure changes.

The new ids can't be traced back: they come from the order of random numbers, and no list of old and new
ids is left.  Changed rows are also dealt and sorted anew by what
they hold now, since their old places depended on the old ids.  All other rows are copied without a shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.headers import quote
from starmart.operators.star import Star, join_star
from starmart.session import new_work_folder
from starmart.sources import hadoopfs, store

#: New ids start here, far above the numbers that order systems give out.
FIRST_NEW_ID = 1 << 62


def latest_orders(star: Star, customer: str = "CUSTOMERID", date: str = "ORDERDATE") -> DataFrame:
    """OLDID and LATEST: the date of each customer's latest order."""
    holding = [d for d, rows in star.dims.items() if date in rows.columns]
    return join_star(star, only=holding).groupBy(F.col(customer).alias("OLDID")).agg(F.max(date).alias("LATEST"))


def inactive_customers(latest: DataFrame, days: int = 365) -> DataFrame:
    """OLDID of customers whose latest order lies more than ``days`` before the latest of all.

    ``latest`` is read twice, so store it first.  Customers without any order date are not inactive.
    """
    newest = F.broadcast(latest.agg(F.max("LATEST").alias("NEWEST")))  # one row
    return (latest.join(newest, F.col("LATEST") < F.col("NEWEST") - F.expr(f"INTERVAL {int(days)} DAYS"))
            .where("OLDID IS NOT NULL").select("OLDID"))


def with_new_ids(old: DataFrame, above: int | None) -> DataFrame:
    """Add NEWID to the distinct ids in OLDID: distinct numbers in random order, all greater than ``above``.

    Every evaluation draws anew, so store the result before using it twice.
    """
    first = max(FIRST_NEW_ID, (above or 0) + 1)
    # This draws from Java's secure generator; Spark's own random numbers follow from a seed in the plan.
    drawn = old.withColumn("_at", F.java_method(F.lit("java.util.UUID"), F.lit("randomUUID")))
    return (drawn.repartition("_at").sortWithinPartitions("_at")
            .select("OLDID", (F.monotonically_increasing_id() + F.lit(first)).alias("NEWID")))


def replaced(rows: DataFrame, ids: DataFrame, customer: str, names: tuple[str, ...]) -> DataFrame:
    """``rows`` with new ids and without the names of the customers in ``ids``.

    Rows that change are dealt and sorted by their new content; the others stay where they are.
    """
    columns = []
    for name in rows.columns:
        value = F.col(quote(name))
        if name == customer:
            value = F.col("NEWID")
        elif name in names:
            value = F.lit(None).cast(rows.schema[name].dataType)
        columns.append(value.alias(name))
    theirs = F.col(quote(customer)) == F.col("OLDID")
    changed = rows.join(ids, theirs).select(*columns)
    content = [F.col(quote(c)) for c in changed.columns]
    return rows.join(ids, theirs, "left_anti").unionByName(changed.repartition(*content).sortWithinPartitions(*content))


def anonymise_inactive(spark: SparkSession, root: str, name: str, days: int = 365, customer: str = "CUSTOMERID",
                       names: tuple[str, ...] = ("CUSTOMERNAME",), date: str = "ORDERDATE") -> list[str]:
    """Publish the stored star without the identity of inactive customers and delete the stars before it.

    Rows in quarantine change too.  Merged feeds are folded into the fact, as ``store.compact`` does.
    Earlier stars are deleted at once, also for readers that have them open.  Only
    folders written by this process can be deleted: the result lists those that still hold old ids, because
    another process wrote them or a branch needs them.  Delete these by hand.
    """
    listing = store.read_table_list(spark, root, name)
    holding = {t.name: store.read_stored(spark, t, convert_dates=bool(t.changes)) for t in listing.tables if customer in t.columns}
    for table, rows in holding.items():
        if not isinstance(rows.schema[customer].dataType, T.LongType):
            raise TypeError(f"{customer} of {table} is no bigint")
    work = new_work_folder(spark, "new-identities")
    try:
        latest_orders(store.load_star(spark, root, name).star, customer, date).write.parquet(f"{work}/latest")
        inactive_customers(spark.read.parquet(f"{work}/latest"), days).write.parquet(f"{work}/old")
        top = [rows.agg(F.max(customer)).first()[0] for rows in holding.values()]
        with_new_ids(spark.read.parquet(f"{work}/old"), max((n for n in top if n is not None), default=None)).write.parquet(f"{work}/new")
        ids = spark.read.parquet(f"{work}/new")
        tables = [(t.name, t.role, t.dimension, replaced(holding[t.name], ids, customer, names)) if t.name in holding else t
                  for t in listing.tables]
        store.write_tables(spark, root, name, tables, listing.source, listing.pinned)
    finally:
        hadoopfs.delete(spark, work)
    store.remove_replaced(spark, root, name, dt.timedelta(0))
    return store.replaced_folders(spark, root, name, customer)
