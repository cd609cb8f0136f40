"""Visits of users, from events that arrive in any order.

Each micro-batch is summed up as sessions of its own and stored.  Sessions of one user
that lie less than a gap apart are parts of one visit, whichever batches they came in, so visits are read by
merging the stored sessions.  A late event that lies between two visits joins them.

Events older than what earlier batches had reached, less a delay, also go to a table of late events.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.money import SUM_TYPE, as_decimal
from starmart.session import saved
from starmart.streaming.results import BatchLog, compute
from starmart.streaming.runs import run_available

SESSION = T.StructType().add("USERID", "long").add("SESSIONSTART", "timestamp_ntz").add("SESSIONEND", "timestamp_ntz").add(
    "EVENTS", "long").add("PURCHASES", "long").add("PURCHASEVALUE", SUM_TYPE)


def _merge(sessions: DataFrame, gap: dt.timedelta, *within: str) -> DataFrame:
    group = ["USERID", *within]
    in_order = Window.partitionBy(*group).orderBy("SESSIONSTART")
    reached = F.max("SESSIONEND").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    apart = reached.isNull() | (F.col("SESSIONSTART") >= reached + F.lit(gap))
    # Equal starts share a visit, so their order does not matter.
    visit = sessions.withColumn("_new", apart.cast("int")).withColumn(
        "_visit", F.sum("_new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return visit.groupBy(*group, "_visit").agg(
        F.min("SESSIONSTART").alias("SESSIONSTART"), F.max("SESSIONEND").alias("SESSIONEND"), F.sum("EVENTS").alias("EVENTS"),
        F.sum("PURCHASES").alias("PURCHASES"), F.sum("PURCHASEVALUE").cast(SUM_TYPE).alias("PURCHASEVALUE")).drop("_visit")


def merge_sessions(sessions: DataFrame, gap: dt.timedelta) -> DataFrame:
    """Merge the sessions of each user that follow each other by less than ``gap``.

    Days are merged first, so a user with very many sessions isn't sorted in one task.
    """
    by_day = _merge(sessions.withColumn("_day", F.col("SESSIONSTART").cast("date")), gap, "_day").drop("_day")
    return _merge(by_day, gap).select(*SESSION.names)


class UserSessions:
    """Visits kept below ``path``: call it with each batch of events."""

    def __init__(self, spark: SparkSession, path: str, events: T.StructType, gap: dt.timedelta = dt.timedelta(minutes=30),
                 delay: dt.timedelta = dt.timedelta(minutes=30)):
        self.gap, self.delay = gap, delay
        self.log = BatchLog(spark, f"{path}/sessions", SESSION)
        self.late = BatchLog(spark, f"{path}/late", events)

    def __call__(self, events: DataFrame, batch: int) -> None:
        if batch in self.log.batches():
            compute(events)
            return
        events = saved(events, "session-events")
        earlier = self.log.rows(before=batch).agg(F.max("SESSIONEND")).first()[0]
        self.late(events.where(F.col("ts") < F.lit(earlier - self.delay)) if earlier else events.limit(0), batch)
        bought: Column = F.col("event_type") == "purchase"
        each = events.select(
            F.col("user_id").alias("USERID"), F.col("ts").cast("timestamp_ntz").alias("SESSIONSTART"),
            F.col("ts").cast("timestamp_ntz").alias("SESSIONEND"), F.lit(1).cast("bigint").alias("EVENTS"),
            F.coalesce(bought, F.lit(False)).cast("bigint").alias("PURCHASES"),
            F.coalesce(F.when(bought, as_decimal(F.col("value"))), F.lit(0)).cast(SUM_TYPE).alias("PURCHASEVALUE"))
        self.log(merge_sessions(each, self.gap), batch)

    def visits(self) -> DataFrame:
        """Every visit so far: USERID, SESSIONSTART, SESSIONEND, EVENTS, PURCHASES, PURCHASEVALUE."""
        return merge_sessions(self.log.rows(), self.gap).withColumn("PURCHASEVALUE", F.col("PURCHASEVALUE").cast("double"))


def run_session_job(events: DataFrame, sessions: UserSessions, checkpoint: str) -> None:
    """Pass all events that have arrived to ``sessions``.

    Rows equal in every column count once, however far apart they arrive; those without a user or time
    are left out.
    """
    known = events.where("user_id IS NOT NULL AND ts IS NOT NULL").dropDuplicates()
    run_available(known.writeStream.foreachBatch(sessions).option("checkpointLocation", checkpoint))
