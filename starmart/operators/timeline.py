"""Rows in order of time: as-of join, running sums, open intervals and trailing totals.

All of these look back along the rows of a key, such as a customer.  One key may
have a large share of all rows, so no task takes a whole key: it is cut into days.  Each day
gets one more row with what the days before it add up to, and is then worked through alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_START = "0001-01-01"


def _by_day(rows: DataFrame, carried: DataFrame, key: str) -> tuple[DataFrame, Window]:
    """Rows of ``_key``, ``_day``, ``_time`` and ``_order`` behind the carried row of their day."""
    both = rows.withColumn("_place", F.lit(1)).unionByName(carried.withColumn("_place", F.lit(0)), allowMissingColumns=True)
    return both, Window.partitionBy(key, "_day").orderBy("_place", "_time", "_order")


def as_of_join(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str, columns: list[str],
               latest: str | None = None) -> DataFrame:
    """Add to each row of ``left`` the ``columns`` of its key's last row of ``right`` at that time.

    That is the last one with ``right_time`` not after ``left_time``; at equal times the one with
    the greatest ``latest`` counts.  A null ``right_time`` holds from the start.  Rows before
    their key's first take that one.  Rows without a time or without any
    row of their key get nulls.  Null keys equal each other; every row of ``left`` stays once.
    """
    given = right.select(F.col(key).alias("_key"), F.coalesce(F.col(right_time), F.lit(_START).cast("timestamp_ntz")).alias("_time"),
                         F.struct(F.lit(0), F.col(latest or right_time).alias("n")).alias("_order"), F.struct(*columns).alias("_value"))
    given = given.withColumn("_day", F.col("_time").cast("date"))
    rows = left.select(F.struct("*").alias("_row"), F.col(key).alias("_key"), F.col(left_time).alias("_time"),
                       F.col(left_time).cast("date").alias("_day"))
    rows = rows.withColumn("_order", F.struct(F.lit(1), F.lit(None).cast(given.schema["_order"].dataType["n"].dataType).alias("n")))

    # What each day starts with: the last value of the days before it, else the key's first.
    last = given.groupBy("_key", "_day").agg(F.max_by("_value", F.struct("_time", "_order")).alias("_last"),
                                             F.min_by("_value", F.struct("_time", "_order")).alias("_first"))
    days = last.unionByName(rows.select("_key", "_day").where("_day IS NOT NULL").distinct(), allowMissingColumns=True)
    days = days.groupBy("_key", "_day").agg(F.max("_last").alias("_last"), F.max("_first").alias("_first"))
    of_key = Window.partitionBy("_key").orderBy("_day")
    before = F.last("_last", ignorenulls=True).over(of_key.rowsBetween(Window.unboundedPreceding, -1))
    first = F.first("_first", ignorenulls=True).over(of_key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    carried = days.select("_key", "_day", F.coalesce(before, first).alias("_value"))

    both, in_day = _by_day(rows.unionByName(given, allowMissingColumns=True), carried, "_key")
    both = both.withColumn("_found", F.last("_value", ignorenulls=True).over(in_day.rowsBetween(Window.unboundedPreceding, 0)))
    return both.where("_row IS NOT NULL").select("_row.*", *(
        F.when(F.col("_time").isNotNull(), F.col(f"_found.{c}")).alias(c) for c in columns))


def running_sums(points: DataFrame, key: str, time: str, order: Column, sums: dict[str, Column]) -> DataFrame:
    """Add to each point the sums over its key's points up to it, by ``time``, then ``order``; equal ones included."""
    points = points.select("*", F.col(time).alias("_time"), F.col(time).cast("date").alias("_day"), order.alias("_order"),
                           *(value.alias(f"_{name}") for name, value in sums.items()))
    days = points.groupBy(key, "_day").agg(*(F.sum(f"_{name}").alias(f"_{name}") for name in sums))
    earlier = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(key, "_day", *(F.sum(f"_{name}").over(earlier).alias(f"_{name}") for name in sums))
    both, in_day = _by_day(points, carried, key)
    both = both.select("*", *(F.sum(f"_{name}").over(in_day).alias(name) for name in sums))
    return both.where("_place = 1").drop("_place", "_time", "_day", "_order", *(f"_{name}" for name in sums))


def open_together(intervals: DataFrame, key: str, id_col: str, start: str, end: str) -> DataFrame:
    """Count for each interval the others of its key that share an instant with it.

    Those are all that start before it ends, less all that end before it starts, so no pairs are
    made.  Returns the key, id, start and end with OTHERS and NEXT: the
    first id, by start, then id, that comes after it and shares an instant with it (null if none does).  An
    interval must not end before it starts; its key and id tell it apart.
    """
    columns = intervals.select(key, id_col, start, end).withColumn("_day", F.col(start).cast("date"))
    following = F.struct(F.col(start).alias("start"), F.col(id_col).alias("id"))
    # A day ends with the first interval of the key's next day.
    firsts = columns.groupBy(key, "_day").agg(F.min(following).alias("_first")).select(
        key, "_day", F.lead("_first").over(Window.partitionBy(key).orderBy("_day")).alias("_next"))
    tails = columns.withColumn("_next", following).withColumn("_place", F.lit(0)).unionByName(
        firsts.withColumn("_place", F.lit(1)), allowMissingColumns=True)
    in_day = Window.partitionBy(key, "_day").orderBy("_place", "_next")
    nexts = tails.withColumn("_next", F.lead("_next").over(in_day)).where("_place = 0")
    nexts = nexts.withColumn("NEXT", F.when(F.col("_next.start") <= F.col(end), F.col("_next.id"))).drop("_next", "_place", "_day")

    points = nexts.withColumn("_ends", F.explode(F.array(F.lit(0), F.lit(1)))).withColumn(
        "_at", F.when(F.col("_ends") == 0, F.col(start)).otherwise(F.col(end)))
    counted = running_sums(points, key, "_at", F.col("_ends"), {"STARTED": 1 - F.col("_ends"), "ENDED": F.col("_ends")})
    return counted.groupBy(key, id_col).agg(
        F.first(start).alias(start), F.first(end).alias(end),
        (F.max("STARTED") - F.min("ENDED") - 1).alias("OTHERS"), F.first("NEXT").alias("NEXT"))


def trailing_sums(points: DataFrame, key: str, id_col: str, time: str, days: int, sums: dict[str, Column]) -> DataFrame:
    """Add to each point the sums over its key's points of the ``days`` before it.

    Counted are points before it by at most ``days`` times 24 hours; those at exactly the same time are not.
    The result is the difference of two running sums.  ``key`` and ``id_col`` tell points apart.
    """
    names = {name: f"own {name}" for name in sums}
    points = points.select(key, id_col, time, *(value.alias(name) for name, value in zip(names.values(), sums.values(), strict=True)))
    # Each point also asks twice, at its own time and at the start of its period, before the points there.
    asks = points.withColumn("_ask", F.explode(F.array(F.lit(0), F.lit(1), F.lit(2)))).withColumn(
        "_at", F.when(F.col("_ask") == 1, F.col(time) - F.expr(f"INTERVAL '{24 * days}' HOUR")).otherwise(F.col(time)))
    so_far = running_sums(asks, key, "_at", (F.col("_ask") == 0).cast("int"),
                          {name: F.when(F.col("_ask") == 0, F.col(own)).otherwise(0) for name, own in names.items()}).where("_ask > 0")
    sign = F.when(F.col("_ask") == 1, -1).otherwise(1)
    return so_far.groupBy(key, id_col).agg(F.first(time).alias(time), *(F.sum(F.col(name) * sign).alias(name) for name in sums))
