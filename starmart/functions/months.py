"""Calendar-month buckets, English month labels and month-gap filling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def month_start(col: Column) -> Column:
    """First day of the value's calendar month, as a date (no time zone)."""
    return F.trunc(col.cast("date"), "month")


def month_label(col: Column) -> Column:
    """English three-letter month name, 'Jan'..'Dec', whatever the locale."""
    return F.date_format(col, "MMM")


def fill_month_gaps(monthly: DataFrame, month_col: str, measures: dict[str, Column],
                    filled_flag: str | None = None) -> DataFrame:
    """Add a zero row for every month missing between the first and last month.

    ``monthly`` holds at most one row per month (an aggregate), so the
    unpartitioned window below sees one row per month, never raw rows.
    Each month emits itself plus the empty months up to the next month
    present; ``measures`` maps output names to the value for a present
    month, and empty months get 0 cast to the value's type.
    """
    w = Window.orderBy(month_col)
    framed = monthly.withColumn("__next", F.lead(F.col(month_col)).over(w))
    nxt = F.col("__next")
    span = F.when(nxt.isNull(), F.array(F.col(month_col))).otherwise(
        F.sequence(F.col(month_col), F.add_months(nxt, -1), F.expr("INTERVAL 1 MONTH")))
    exploded = framed.select("*", F.posexplode(span).alias("__pos", "__month"))
    cols = [F.col("__month").alias(month_col)]
    for name, value in measures.items():
        cols.append(F.when(F.col("__pos") == 0, value).otherwise(F.lit(0).cast(_type_of(monthly, value)))
                    .alias(name))
    if filled_flag:
        cols.append((F.col("__pos") > 0).alias(filled_flag))
    return exploded.select(*cols)


def fill_month_gaps_by_group(monthly: DataFrame, group_col: str, month_col: str,
                             measures: dict[str, Column]) -> DataFrame:
    """Like :func:`fill_month_gaps`, per group, over the months of all groups.

    Every group gets every month from the earliest to the latest month seen
    in any group.  The first row of a group also emits the months before it
    from the global start, the last row those after it up to the global end,
    so no cross join of groups and months is needed.
    """
    whole = Window.partitionBy()
    first_all = F.min(month_col).over(whole)
    last_all = F.max(month_col).over(whole)
    per_group = Window.partitionBy(group_col).orderBy(month_col)
    prev = F.lag(F.col(month_col)).over(per_group)
    nxt = F.lead(F.col(month_col)).over(per_group)
    framed = monthly.select(
        "*",
        F.when(prev.isNull(), first_all).otherwise(F.col(month_col)).alias("__from"),
        F.when(nxt.isNull(), last_all).otherwise(F.add_months(nxt, -1)).alias("__to"),
    )
    exploded = framed.select(
        "*", F.explode(F.sequence(F.col("__from"), F.col("__to"), F.expr("INTERVAL 1 MONTH"))).alias("__month"))
    cols = [F.col(group_col), F.col("__month").alias(month_col)]
    for name, value in measures.items():
        cols.append(F.when(F.col("__month") == F.col(month_col), value)
                    .otherwise(F.lit(0).cast(_type_of(monthly, value))).alias(name))
    return exploded.select(*cols)


def _type_of(df: DataFrame, value: Column) -> str:
    return df.select(value).schema.fields[0].dataType.simpleString()
