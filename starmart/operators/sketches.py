"""Approximate aggregates for very large joined tables.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``) with a
  relative standard deviation of 1%, so estimates stay well inside 5%.
* Quantiles use Spark's Greenwald-Khanna summaries (``percentile_approx``)
  with accuracy 10,000, read at 1,000 points: the rank error stays below n / 500.
* Daily summaries hold mergeable sketches, so that any period is answered from its
  days: HyperLogLog for distinct customers (relative standard deviation of 0.6%) and KLL for the median
  (rank error below 1%).
* Heavy hitters use Spark's frequent-items sketch (``approx_top_k``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.money import present
from starmart.functions.months import month_start
from starmart.operators.star import line_copies

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000
QUANTILE_POINTS = 1_000


def approx_distinct_per_month(joined: DataFrame, column: str, out: str) -> DataFrame:
    """MONTHSTART, estimated distinct non-null ``column`` values per month."""
    return (joined.where(F.col("ORDERDATE").isNotNull())
            .groupBy(month_start(F.col("ORDERDATE")).alias("MONTHSTART"))
            .agg(F.approx_count_distinct(F.col(column), DISTINCT_RSD).cast("double").alias(out))
            .orderBy("MONTHSTART"))


def revenue_quantiles_by_segment(joined: DataFrame) -> DataFrame:
    """CUSTOMERSEGMENT, P50, P90, P99 of line revenue (null and NaN left out).

    Rows that stand for equally many joined rows share a summary.  Each summary gives
    ``QUANTILE_POINTS`` evenly spaced values, which are then ranked together by what they stand for.
    """
    rev = present(F.col("REVENUE"))
    grid = F.array(*[F.lit((i + 0.5) / QUANTILE_POINTS) for i in range(QUANTILE_POINTS)])
    points = (joined.where(F.col("CUSTOMERSEGMENT").isNotNull() & rev.isNotNull())
              .groupBy("CUSTOMERSEGMENT", line_copies(joined).alias("__c"))
              .agg(F.percentile_approx(rev, grid, QUANTILE_ACCURACY).alias("__v"), F.count("*").alias("__n"))
              .select("CUSTOMERSEGMENT", F.explode("__v").alias("__v"), (F.col("__n") * F.col("__c")).alias("__w")))
    segment = Window.partitionBy("CUSTOMERSEGMENT")
    ranked = (points.withColumn("__upto", F.sum("__w").over(segment.orderBy("__v")))
              .withColumn("__all", F.sum("__w").over(segment)))
    return ranked.groupBy("CUSTOMERSEGMENT").agg(*[
        F.min(F.when(F.col("__upto") >= F.col("__all") * F.lit(q), F.col("__v"))).alias(name)
        for name, q in (("P50", 0.5), ("P90", 0.9), ("P99", 0.99))])


def daily_summaries(joined: DataFrame) -> DataFrame:
    """One row per day with orders: DAY, CUSTOMERS and REVENUES (sketches).  Rows of new days can be added later."""
    dated = joined.where(F.col("ORDERDATE").isNotNull())
    return dated.groupBy(F.col("ORDERDATE").cast("date").alias("DAY")).agg(
        F.hll_sketch_agg("CUSTOMERID", F.lit(15)).alias("CUSTOMERS"),
        F.kll_sketch_agg_double(present(F.col("REVENUE")), F.lit(800)).alias("REVENUES"))


def trailing_estimates(summaries: DataFrame, periods: tuple[int, ...] = (7, 30, 90)) -> DataFrame:
    """Distinct customers and median line revenue of the last days, for every day: DAY, DAYS, CUSTOMERS, MEDIANREVENUE.

    ``summaries`` holds one small row per calendar day, which a single task can merge.  Days without orders are
    filled in; a period without any has 0 customers and no median.
    """
    days = summaries.agg(F.min("DAY").alias("a"), F.max("DAY").alias("b")).where("a IS NOT NULL").select(
        F.explode(F.sequence("a", "b")).alias("DAY"))
    every = days.join(summaries, "DAY", "left").withColumn("_n", F.unix_date("DAY"))

    def period(length: int) -> DataFrame:
        last = Window.orderBy("_n").rangeBetween(1 - length, 0)
        merged = every.select("DAY", F.hll_union_agg("CUSTOMERS").over(last).alias("c"),
                              F.kll_merge_agg_double("REVENUES").over(last).alias("r"))
        return merged.select("DAY", F.lit(length).alias("DAYS"),
                             F.coalesce(F.hll_sketch_estimate("c"), F.lit(0)).cast("double").alias("CUSTOMERS"),
                             F.when(F.kll_sketch_get_n_double("r") > 0, F.kll_sketch_get_quantile_double("r", F.lit(0.5))).alias("MEDIANREVENUE"))

    return reduce(DataFrame.unionByName, map(period, periods))


def approx_heavy_hitters(joined: DataFrame, column: str, share: float = 0.01, tracked: int = 40_000) -> DataFrame:
    """Items holding at least ``share`` of the joined rows with a value, with estimated counts (LINES).

    One pass with frequent-items sketches of ``tracked`` items, one for all rows that stand for
    equally many joined rows.  Counts are off by less than 12 / ``tracked`` of all rows.  Items are
    kept from three quarters of ``share`` on, so none above it is missed.
    """
    top = F.call_function("approx_top_k", F.col(column), F.lit(tracked // 4), F.lit(tracked))
    found = (joined.where(F.col(column).isNotNull()).groupBy(line_copies(joined).alias("__c"))
             .agg(top.alias("__top"), F.count("*").alias("__n")))
    # One row per number of copies: how many joined rows there are in all.
    sized = found.withColumn("__all", F.sum(F.col("__n") * F.col("__c")).over(Window.partitionBy()))
    return (sized.select(F.explode("__top").alias("__i"), "__c", "__all")
            .groupBy(F.col("__i.item").alias(column), "__all")
            .agg(F.sum(F.col("__i.count") * F.col("__c")).cast("double").alias("LINES"))
            .where(F.col("LINES") >= F.col("__all") * 0.75 * share).select(column, "LINES"))
