"""Monthly revenue and line counts that each micro-batch of the change feed brings up to date.

Every order line is stored with what it counts for.  A batch looks up the lines that it names, takes
what they counted for from their months, adds what they are now, and stores the months
that changed.  Other lines are not counted again.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.money import SUM_TYPE, as_decimal
from starmart.functions.months import month_start
from starmart.operators.feed import CHANGE, LINE_KEY, OFFSET, RECEIVED
from starmart.streaming.results import BatchLog, compute

_COUNTED = T.StructType().add("MONTHSTART", "date").add("REVENUE", SUM_TYPE).add("LINES", "long")


class LiveMonths:
    """A sink for :func:`feed_stream.run_feed_job` that keeps its tables below ``path``.

    A batch that comes again after a stop changes nothing, and one that stopped half-way is finished.
    """

    #: What it needs of a line besides its key and arrival.
    COLUMNS = (CHANGE, "ORDERDATE", "REVENUE")

    def __init__(self, spark: SparkSession, path: str, feed: T.StructType):
        keys = [feed[c] for c in (*LINE_KEY, RECEIVED, OFFSET)]
        self._lines = BatchLog(spark, f"{path}/lines", T.StructType([*keys, *_COUNTED.fields]))
        self._months = BatchLog(spark, f"{path}/months", T.StructType([T.StructField("BATCH", T.LongType()), *_COUNTED.fields]))

    def batches(self) -> dict[int, str]:
        """The batches whose months are stored."""
        return self._months.batches()

    def __call__(self, rows: DataFrame, batch: int) -> None:
        if batch in self._lines.batches():
            compute(rows)
        else:
            self._lines(self._latest_lines(rows), batch)
        if batch not in self.batches():
            self._months(self._changed_months(batch), batch)

    def _latest_lines(self, rows: DataFrame) -> DataFrame:
        is_line = (F.col(CHANGE) != "delete") & F.col("ORDERDATE").isNotNull()
        counted = F.struct(RECEIVED, OFFSET, F.when(is_line, month_start(F.col("ORDERDATE"))).alias("MONTHSTART"),
                           F.when(is_line, F.coalesce(as_decimal(F.col("REVENUE")), F.lit(0))).otherwise(0).cast(SUM_TYPE).alias("REVENUE"),
                           is_line.cast("long").alias("LINES"))
        latest = rows.groupBy(*LINE_KEY).agg(F.max_by(counted, F.struct(RECEIVED, OFFSET)).alias("_now"))
        return latest.select(*LINE_KEY, "_now.*")

    def _changed_months(self, batch: int) -> DataFrame:
        now = self._lines.read([self._lines.batches()[batch]])
        named = now.select(*(F.col(k).alias(f"_{k}") for k in LINE_KEY))
        same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in LINE_KEY))
        before = self._lines.rows(before=batch).join(named, same, "left_semi")
        both = before.withColumn("_old", F.lit(True)).unionByName(now.withColumn("_old", F.lit(False)))
        what, at = F.struct(*_COUNTED.names), F.struct(RECEIVED, OFFSET)
        # A change that was sent again is older than what the line counts for, and moves nothing.
        lines = both.groupBy(*LINE_KEY).agg(F.max_by(what, at).alias("_now"), F.max_by(what, F.when(F.col("_old"), at)).alias("_was"))
        moves = lines.select("_now.*").unionByName(
            lines.select("_was.MONTHSTART", (-F.col("_was.REVENUE")).alias("REVENUE"), (-F.col("_was.LINES")).alias("LINES")))
        moves = _added_up(moves.where("MONTHSTART IS NOT NULL")).where("REVENUE <> 0 OR LINES <> 0")
        # From here on there is one row per month.
        known = _latest(self._months.rows(before=batch)).join(F.broadcast(moves.select("MONTHSTART")), "MONTHSTART", "left_semi")
        return _added_up(moves.unionByName(known)).select(F.lit(batch).cast("long").alias("BATCH"), *_COUNTED.names)

    def updates(self) -> DataFrame:
        """The months that each batch changed, as they stood after it: BATCH, MONTHSTART, REVENUE, LINES."""
        return self._months.rows().withColumn("REVENUE", F.col("REVENUE").cast("double"))

    def months(self) -> DataFrame:
        """The months that have lines now: MONTHSTART, REVENUE, LINES."""
        return _latest(self.updates()).where("LINES > 0").orderBy("MONTHSTART")


def _latest(months: DataFrame) -> DataFrame:
    what = F.max_by(F.struct("REVENUE", "LINES"), "BATCH").alias("_m")
    return months.groupBy("MONTHSTART").agg(what).select("MONTHSTART", "_m.*")


def _added_up(moves: DataFrame) -> DataFrame:
    return moves.groupBy("MONTHSTART").agg(F.sum("REVENUE").cast(SUM_TYPE).alias("REVENUE"), F.sum("LINES").alias("LINES"))
