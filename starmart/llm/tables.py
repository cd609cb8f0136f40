"""Shared steps of the training-data operators: batches, small sides of joins, running totals."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import saved

#: A side with at most this many rows of a few numbers each (some 64 MB) may be broadcast.
BROADCAST_ROWS = 2_000_000

#: Rows that one task ranks or sums in order.
RUN_ROWS = 50_000


def slices(batches: Iterable[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that few whole texts are Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
    # Workers live on after a task; what Arrow holds in reserve would stay taken.
    pa.default_memory_pool().release_unused()


def picked(df: DataFrame, **columns: str) -> DataFrame:
    """The given columns under new names; other columns may have names that differ only in case."""
    at = {new: df.columns.index(old) for new, old in columns.items()}
    return numbered(df).select(*(F.col(f"_{i}").alias(new) for new, i in at.items()))


def numbered(df: DataFrame) -> DataFrame:
    """The same columns named _0, _1 and so on, so that no added name can clash with them."""
    return df.toDF(*(f"_{i}" for i in range(len(df.columns))))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added while ``df`` has such a column."""
    while name.lower() in (c.lower() for c in df.columns):
        name += "_"
    return name


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a table of narrow rows for broadcast if it has at most ``rows``.

    A larger one is returned as it is, and the join shuffles.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def with_running_total(df: DataFrame, group: str, place: str, tie: str, value: str, purpose: str) -> DataFrame:
    """Add BEFORE, the sum of ``value`` over earlier rows of the group, and TOTAL, that of the group.

    Rows are ordered by ``place``, a number spread evenly over [0, 1), then by
    ``tie``.  No task sums a whole group: rows are cut into runs by ``place``,
    the runs' sums are added up, and each run continues from there.
    """
    df = saved(df, purpose)
    runs = 1 + df.count() // RUN_ROWS
    df = df.withColumn("_run", F.floor(F.col(place) * runs))
    # Null groups count as a group of their own.
    sums = df.groupBy(F.col(group).alias("_group"), F.col("_run").alias("_at")).agg(F.sum(value).alias("_sum"))
    in_group = Window.partitionBy("_group")
    sums = (sums.withColumn("_start", F.sum("_sum").over(in_group.orderBy("_at")) - F.col("_sum"))
            .withColumn("TOTAL", F.sum("_sum").over(in_group)))
    in_run = Window.partitionBy(group, "_run").orderBy(place, tie).rowsBetween(Window.unboundedPreceding, 0)
    return (df.withColumn("_own", F.sum(value).over(in_run) - F.col(value))
            .join(broadcast_if_small(sums), F.col(group).eqNullSafe(F.col("_group")) & (F.col("_run") == F.col("_at")))
            .withColumn("BEFORE", F.col("_start") + F.col("_own"))
            .drop("_run", "_group", "_at", "_sum", "_start", "_own"))
