"""Monthly revenue and line counts that follow a change feed without a recount.

A run takes the feed's days since the last one.  For each line that these days name it looks up
what the line counted for so far, takes that from its month and adds what the line is
now.  Every day's totals are stored, which shows how it restated earlier months.

A run writes folders of its own and is then committed by a file named after its last
day.  After a stop the next run starts from the last commit, so no day is lost or counted twice.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.headers import quote
from starmart.functions.money import SUM_TYPE, as_decimal, decimal_sum
from starmart.functions.months import month_start
from starmart.operators.feed import CHANGE, LINE_KEY, OFFSET, RECEIVED, content_columns, drop_resends
from starmart.session import saved
from starmart.sources import hadoopfs

_COMMIT = re.compile(r"^(\d{8})-\w+$")
_START = "00000000"


class MonthlyTotals:
    """Totals kept below ``path``; one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def runs(self) -> dict[str, str]:
        """Last day and folder of every committed run, in order."""
        names = sorted(hadoopfs.list_names(self.spark, f"{self.path}/_commits"))
        return {m.group(1): f"{self.path}/{name}" for name in names if (m := _COMMIT.match(name))}

    def _commit(self, day: str, **tables: DataFrame) -> None:
        name = f"{day}-{uuid.uuid4().hex[:12]}"
        for table, rows in tables.items():
            rows.write.parquet(f"{self.path}/{name}/{table}")
        hadoopfs.write_text_atomically(self.spark, f"{self.path}/_commits", name, "")

    def _read(self, table: str, folders: list[str]) -> DataFrame:
        return self.spark.read.parquet(*(f"{folder}/{table}" for folder in folders))

    def start(self, lines: DataFrame) -> None:
        """Count the sales lines from which the feed starts."""
        lines = lines.groupBy(*LINE_KEY, month_start(F.col("ORDERDATE")).alias("MONTHSTART")).agg(
            F.coalesce(decimal_sum(F.col("REVENUE")), F.lit(0).cast(SUM_TYPE)).alias("REVENUE"), F.count("*").alias("N"))
        lines = saved(lines, "counted-lines")
        totals = lines.where("MONTHSTART IS NOT NULL").groupBy("MONTHSTART").agg(
            F.sum("REVENUE").cast(SUM_TYPE).alias("REVENUE"), F.sum("N").alias("N"))
        never = F.lit(None).cast("date")
        self._commit(_START, lines=lines.withColumn("DAY", never), totals=totals.withColumn("ASOF", never))

    def apply(self, feed: DataFrame, until: dt.date | None = None) -> None:
        """Take in the feed's days after the last run, up to ``until``, which must be complete."""
        runs = self.runs()
        last, folders = list(runs)[-1], list(runs.values())
        received = F.col(RECEIVED).cast("date")
        if last != _START:
            feed = feed.where(F.col(RECEIVED) >= dt.datetime.strptime(last, "%Y%m%d") + dt.timedelta(days=1))
        if until is not None:
            feed = feed.where(F.col(RECEIVED) < dt.datetime.combine(until, dt.time()) + dt.timedelta(days=1))
        content = [F.col(quote(c)) for c in content_columns(feed)]
        fresh = drop_resends(feed).withColumn("CONTENT", F.xxhash64(*content)).withColumn("DAY", received)
        if last != _START:
            fresh = fresh.join(self._read("seen", folders[1:]), [*LINE_KEY, "CONTENT"], "left_anti")
        fresh = saved(fresh, "fresh-changes")
        days = [r.DAY for r in fresh.select("DAY").distinct().orderBy("DAY").collect()]
        if not days:
            return

        # The last change of each line and day decides what the line counts for after that day.
        is_line = (F.col(CHANGE) != "delete") & F.col("ORDERDATE").isNotNull()
        now = F.struct(F.when(is_line, month_start(F.col("ORDERDATE"))).alias("MONTHSTART"),
                       F.coalesce(as_decimal(F.col("REVENUE")), F.lit(0)).cast(SUM_TYPE).alias("REVENUE"),
                       is_line.cast("bigint").alias("N"))
        changed = fresh.groupBy(*LINE_KEY, "DAY").agg(F.max_by(now, F.struct(RECEIVED, OFFSET)).alias("NOW"))
        of_line = Window.partitionBy(*LINE_KEY)
        changed = changed.withColumn("BEFORE", F.lag("NOW").over(of_line.orderBy("DAY")))
        known = self._read("lines", folders).join(changed.select(*LINE_KEY).distinct(), list(LINE_KEY), "left_semi")
        known = known.withColumn("_last", F.max("DAY").over(of_line)).where("DAY <=> _last").drop("DAY", "_last")
        known = known.join(changed.groupBy(*LINE_KEY).agg(F.min("DAY").alias("DAY")), list(LINE_KEY))

        def moved(rows: DataFrame, column: str, sign: int) -> DataFrame:
            return rows.select("DAY", f"{column}MONTHSTART", (F.col(f"{column}REVENUE") * sign).alias("REVENUE"),
                               (F.col(f"{column}N") * sign).alias("N"))

        moves = moved(changed, "NOW.", 1).union(moved(changed, "BEFORE.", -1)).union(moved(known, "", -1))
        before = self._read("totals", folders[-1:])
        latest = before.agg(F.max("ASOF")).first()[0]
        before = before.where(F.col("ASOF").eqNullSafe(F.lit(latest))).select(F.lit(None).cast("date").alias("DAY"), "MONTHSTART", "REVENUE", "N")
        # From here on there is one row per day and month.
        moves = moves.where("MONTHSTART IS NOT NULL").groupBy("DAY", "MONTHSTART").agg(F.sum("REVENUE").alias("REVENUE"), F.sum("N").alias("N"))
        moves = moves.unionByName(before)
        every = moves.select("MONTHSTART").distinct().select(F.explode(F.array(*map(F.lit, days))).alias("DAY"), "MONTHSTART",
                                                             F.lit(0).alias("REVENUE"), F.lit(0).alias("N"))
        so_far = Window.partitionBy("MONTHSTART").orderBy(F.asc_nulls_first("DAY"))
        totals = (moves.unionByName(every).groupBy("DAY", "MONTHSTART").agg(F.sum("REVENUE").alias("REVENUE"), F.sum("N").alias("N"))
                  .select(F.col("DAY").alias("ASOF"), "MONTHSTART", F.sum("REVENUE").over(so_far).cast(SUM_TYPE).alias("REVENUE"),
                          F.sum("N").over(so_far).alias("N")).where("ASOF IS NOT NULL"))
        state = changed.groupBy(*LINE_KEY).agg(F.max_by("NOW", "DAY").alias("NOW"), F.max("DAY").alias("DAY"))
        self._commit(f"{days[-1]:%Y%m%d}", lines=state.select(*LINE_KEY, "NOW.*", "DAY"), seen=fresh.select(*LINE_KEY, "CONTENT"),
                     totals=totals)

    def restatements(self) -> DataFrame:
        """Each day's totals for every month that then has lines: ASOF, MONTHSTART, REVENUE, ORDERSPERMONTH."""
        totals = self._read("totals", list(self.runs().values())).where("ASOF IS NOT NULL AND N > 0")
        return totals.select("ASOF", "MONTHSTART", F.col("REVENUE").cast("double").alias("REVENUE"), F.col("N").alias("ORDERSPERMONTH"))
