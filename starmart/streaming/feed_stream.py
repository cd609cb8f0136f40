"""The change feed as a stream, and the jobs built on it.

The feed arrives as Parquet files in a landing folder.  Resends are dropped
by the same aggregation as in batch jobs: per distinct content, Spark's state
store keeps the first arrival across micro-batches and restarts.  Each
micro-batch passes on the contents that it named, with their first arrival.
A content that is named again comes again with the same arrival, so whatever takes the latest row
of each order line is not misled by it.

The rows go to one of three sinks: ``live_months.LiveMonths``, which keeps monthly totals up to date;
a :class:`BatchLog`, from which revenue, counts and top customers can be counted at any time; or the
stored star, whose fact takes every batch as changes beside its base files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.money import money_sum
from starmart.functions.months import fill_month_gaps, month_label, month_start
from starmart.operators.feed import OFFSET, RECEIVED, current_lines, drop_resends, first_arrivals, in_line_order
from starmart.sources import store
from starmart.streaming.results import BatchLog, compute
from starmart.streaming.runs import run_available


def feed_stream(spark: SparkSession, landing: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """Read the landing folder as a stream, oldest files first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false").parquet(landing))


def feed_log(spark: SparkSession, landing: str, out: str) -> BatchLog:
    """The log below ``out`` for the feed that arrives in ``landing``."""
    return BatchLog(spark, out, spark.read.parquet(landing).schema)


def into_star(spark: SparkSession, root: str, name: str, feed_name: str) -> Callable[[DataFrame, int], None]:
    """A sink that merges each batch of the feed into a stored star's fact, once."""
    def merge(rows: DataFrame, batch: int) -> None:
        label = f"{feed_name}-{batch}"
        if any(label in t.changes for t in store.read_table_list(spark, root, name).tables):
            compute(rows)
        store.merge_feed(spark, root, name, rows, label)
    return merge


def run_feed_job(spark: SparkSession, landing: str, sink: Callable[[DataFrame, int], None], checkpoint: str,
                 files_per_batch: int = 1, columns: tuple[str, ...] | None = None) -> None:
    """Pass everything in ``landing`` to ``sink``: whole rows, or each line's key, arrival and ``columns``.

    A sink that needs few columns should name them, since the state grows with them.

    Progress and state live in ``checkpoint``; running again with the same
    checkpoint resumes after the last completed batch.
    """
    feed = feed_stream(spark, landing, spark.read.parquet(landing).schema, files_per_batch)
    fresh = drop_resends(feed) if columns is None else first_arrivals(feed, columns)
    run_available(fresh.writeStream.outputMode("update").foreachBatch(sink)
                  .option("checkpointLocation", checkpoint))


def _dated_lines(log: BatchLog) -> DataFrame:
    return (current_lines(log.rows()).where(F.col("ORDERDATE").isNotNull())
            .groupBy(month_start(F.col("ORDERDATE")).alias("MONTHSTART")))


def monthly_revenue(log: BatchLog) -> DataFrame:
    """Revenue of the current lines per month that has any."""
    return _dated_lines(log).agg(money_sum(F.col("REVENUE")).alias("REVENUE")).orderBy("MONTHSTART")


def monthly_lines(log: BatchLog) -> DataFrame:
    """Current lines per month that has any."""
    return _dated_lines(log).agg(F.count("*").alias("LINES")).orderBy("MONTHSTART")


def monthly_lines_with_gaps(log: BatchLog) -> DataFrame:
    """Current lines per month from the first to the last that has any, empty months as 0."""
    return with_empty_months(monthly_lines(log))


def with_empty_months(months: DataFrame) -> DataFrame:
    """MONTHSTART, MONTH and ORDERSPERMONTH from monthly LINES, with the months between them that have none."""
    filled = fill_month_gaps(months, "MONTHSTART", {"ORDERSPERMONTH": F.col("LINES")})
    return filled.select("MONTHSTART", month_label(F.col("MONTHSTART")).alias("MONTH"), "ORDERSPERMONTH").orderBy("MONTHSTART")


def top_customers(log: BatchLog, n: int = 10) -> DataFrame:
    """The customers whose current lines have the highest revenue."""
    return (current_lines(log.rows()).where("CUSTOMERID IS NOT NULL AND CUSTOMERNAME IS NOT NULL")
            .groupBy("CUSTOMERID", "CUSTOMERNAME").agg(money_sum(F.col("REVENUE")).alias("LIFETIMEREVENUE"))
            .orderBy(F.desc("LIFETIMEREVENUE"), "CUSTOMERID", "CUSTOMERNAME").limit(n))


def fresh_rows(log: BatchLog) -> DataFrame:
    """The feed without resends."""
    return in_line_order(drop_resends(log.rows()))


def late_rows(stream: DataFrame, late_days: int = 7) -> DataFrame:
    """Feed rows received more than ``late_days`` after their order date."""
    micros = F.expr(f"timestampdiff(MICROSECOND, {'ORDERDATE'}, {RECEIVED})")
    day = 86_400_000_000
    return stream.where(F.col("ORDERDATE").isNotNull() & (micros > F.lit(late_days * day))).select(
        OFFSET, "ORDERID", "PRODUCTID", "ORDERDATE", RECEIVED,
        F.floor(micros / F.lit(day)).cast("bigint").alias("DAYSLATE"))


def run_late_rows(spark: SparkSession, landing: str, out: str, checkpoint: str, late_days: int = 7,
                  files_per_batch: int = 1) -> DataFrame:
    """Route late feed rows to their own Parquet table (exactly-once file sink)."""
    schema = spark.read.parquet(landing).schema
    run_available(late_rows(feed_stream(spark, landing, schema, files_per_batch), late_days).writeStream.format("parquet")
                  .option("path", out).option("checkpointLocation", checkpoint))
    return spark.read.parquet(out)
