"""Customers over time: who comes back, and what was known of them when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.months import month_start
from starmart.operators.feed import CHANGE, OFFSET, RECEIVED, drop_resends

ATTRIBUTES = ("CUSTOMERNAME", "CUSTOMERREGION", "CUSTOMERSEGMENT")


def cohort_retention(joined: DataFrame) -> DataFrame:
    """How many customers of each first month buy again in each later month.

    Returns COHORT, MONTHSAFTER, COHORTSIZE, ACTIVE and RETENTION for every
    month up to the last with orders.  Rows without a customer or order date
    are left out.
    """
    months = (joined.select("CUSTOMERID", month_start(F.col("ORDERDATE")).alias("__month")).dropna().distinct()
              .withColumn("COHORT", F.min("__month").over(Window.partitionBy("CUSTOMERID"))))
    active = months.groupBy("COHORT", "__month").agg(F.count("*").alias("__n"))
    # From here on there is one row per cohort.
    cohorts = active.groupBy("COHORT").agg(
        F.max("__month").alias("__last"), F.map_from_entries(F.collect_list(F.struct("__month", "__n"))).alias("__active"))
    last = F.max("__last").over(Window.partitionBy())
    every = F.sequence("COHORT", F.col("__end"), F.expr("INTERVAL 1 MONTH"))
    return (cohorts.withColumn("__end", last)
            .select("COHORT", "__active", F.posexplode(every).alias("MONTHSAFTER", "__month"))
            .select("COHORT", "MONTHSAFTER", F.try_element_at("__active", F.col("COHORT")).alias("COHORTSIZE"),
                    F.coalesce(F.try_element_at("__active", F.col("__month")), F.lit(0).cast("bigint")).alias("ACTIVE"))
            .withColumn("RETENTION", F.col("ACTIVE") / F.col("COHORTSIZE"))
            .orderBy("COHORT", "MONTHSAFTER"))


def attribute_history(customers: DataFrame, feed: DataFrame) -> DataFrame:
    """Every version of each customer's attributes with its period of validity.

    ``customers`` holds one row per CUSTOMERID, known from the start; the feed's
    inserts and updates follow in order of arrival.  Returns CUSTOMERID,
    VERSION, the attributes, VALIDFROM and VALIDTO (null: from the start, still valid).

    Changes are first looked for within each day of a customer, then between
    what the days leave, so a customer with very many rows isn't sorted in one task.
    """
    attributes = F.struct(*ATTRIBUTES)
    start = customers.select("CUSTOMERID", attributes.alias("__now"), F.lit(None).cast("timestamp_ntz").alias("VALIDFROM"),
                             F.lit(None).cast("bigint").alias(OFFSET))
    later = drop_resends(feed).where(F.col(CHANGE) != "delete").select(
        "CUSTOMERID", attributes.alias("__now"), F.col(RECEIVED).alias("VALIDFROM"), OFFSET)
    arrival = [F.asc_nulls_first("VALIDFROM"), F.asc_nulls_first(OFFSET)]

    def changes(rows: DataFrame, *group: str) -> DataFrame:
        before = F.lag("__now").over(Window.partitionBy(*group).orderBy(*arrival))
        return rows.withColumn("__before", before).where(~F.col("__now").eqNullSafe(F.col("__before"))).drop("__before")

    by_day = start.unionByName(later).withColumn("__day", F.col("VALIDFROM").cast("date"))
    versions = changes(changes(by_day, "CUSTOMERID", "__day"), "CUSTOMERID")
    in_order = Window.partitionBy("CUSTOMERID").orderBy(*arrival)
    return versions.select("CUSTOMERID", F.row_number().over(in_order).alias("VERSION"), "__now.*", "VALIDFROM",
                           F.lead("VALIDFROM").over(in_order).alias("VALIDTO"))
