"""Order lines that have settled: no change for a period, so that they can be billed.

The feed's own clock decides, which is the latest arrival so far.  Between
batches only each line's last change is kept, until it settles, is deleted or is followed by another.  A
line is reported in the batch in which it settles, once, restarts included.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.headers import quote
from starmart.operators.feed import CHANGE, LINE_KEY, OFFSET, RECEIVED, content_columns
from starmart.session import saved
from starmart.streaming.results import BatchLog, compute
from starmart.streaming.runs import run_available

_LINE = T.StructType().add("ORDERID", "long").add("PRODUCTID", "long").add(OFFSET, "long")
_WAITING = T.StructType([*_LINE.fields]).add(RECEIVED, "timestamp_ntz").add("REVENUE", "double").add(CHANGE, "string")
_SETTLED = T.StructType([*_LINE.fields]).add("SETTLEDAT", "timestamp_ntz").add("REVENUE", "double")
_CLOCK = T.StructType().add("LATEST", "timestamp_ntz").add("SEEN", T.StructType().add(RECEIVED, "timestamp_ntz").add(OFFSET, "long"))


class SettledLines:
    """Settled lines kept below ``path``: call it with each batch of changes."""

    def __init__(self, spark: SparkSession, path: str, after: dt.timedelta = dt.timedelta(days=30)):
        self.after = after
        self.waiting, self.clock, self.log = (
            BatchLog(spark, f"{path}/{name}", schema) for name, schema in
            (("waiting", _WAITING), ("clock", _CLOCK), ("settled", _SETTLED)))

    def __call__(self, changes: DataFrame, batch: int) -> None:
        if batch in self.log.batches():
            compute(changes)
            return
        changes = saved(changes, "changes")
        clock = self.clock.rows(before=batch).unionByName(
            changes.select(F.col("LATEST"), F.struct(RECEIVED, OFFSET).alias("SEEN"))).agg(
            F.max("LATEST").alias("LATEST"), F.max("SEEN").alias("SEEN")).select(*_CLOCK.names)
        seen = self.clock.rows(before=batch).agg(F.max("SEEN").alias("SEEN")).first().SEEN
        if seen:  # a resend names an earlier change again
            changes = changes.where(F.struct(RECEIVED, OFFSET) > F.struct(F.lit(seen[0]).cast("timestamp_ntz"), F.lit(seen[1])))
        latest = clock.first().LATEST

        last = self.waiting.batches()
        waiting = self.waiting.read([last[max(b for b in last if b < batch)]] if any(b < batch for b in last) else [])
        known = waiting.unionByName(changes.select(*_WAITING.names))
        following = F.lead(RECEIVED).over(Window.partitionBy(*LINE_KEY).orderBy(RECEIVED, OFFSET))
        known = known.withColumn("NEXT", following).withColumn("SETTLEDAT", F.col(RECEIVED) + F.lit(self.after))
        quiet = (F.col(CHANGE) != "delete") & (F.coalesce("NEXT", F.lit(latest).cast("timestamp_ntz")) >= F.col("SETTLEDAT"))
        known = saved(known.withColumn("SETTLED", quiet).join(
            self.log.rows(before=batch).select(*LINE_KEY), list(LINE_KEY), "left_anti"), "known-changes")
        settled = known.where("SETTLED").groupBy(*LINE_KEY).agg(
            F.min_by(F.struct(OFFSET, "SETTLEDAT", "REVENUE"), F.struct(RECEIVED, OFFSET)).alias("FIRST")).select(*LINE_KEY, "FIRST.*")
        open_ = known.where((F.col(CHANGE) != "delete") & F.col("NEXT").isNull()).join(settled, list(LINE_KEY), "left_anti")
        self.waiting(open_.select(*_WAITING.names), batch)
        self.clock(clock, batch)
        self.log(settled, batch)  # last: it tells that the batch is done

    def lines(self) -> DataFrame:
        """The lines settled so far: ORDERID, PRODUCTID, FEEDOFFSET, SETTLEDAT, REVENUE."""
        return self.log.rows()


def run_settled_job(feed: DataFrame, settled: SettledLines, checkpoint: str) -> None:
    """Pass the feed's changes that have arrived, in order, to ``settled``.

    Resends are no changes, but they move the clock on.
    """
    content = [F.col(quote(c)) for c in content_columns(feed)]
    changes = feed.groupBy(*content).agg(F.min(F.struct(RECEIVED, OFFSET)).alias("FIRST"), F.max(RECEIVED).alias("LATEST"))
    changes = changes.select(*LINE_KEY, CHANGE, "REVENUE", "FIRST.*", "LATEST")
    run_available(changes.writeStream.outputMode("update").foreachBatch(settled).option("checkpointLocation", checkpoint))
