"""Stratified sampling: up to K uniformly drawn rows per stratum, exactly.

Each row gets a uniform number u, hashed from its values, its number among
equal rows and the seed, so the same seed always draws the same rows; the sample of a stratum is its K
rows with the smallest u, which is a uniform draw without replacement.
Ranking a whole stratum would put all of its rows in one task, so the
ranking is restricted to candidates: per stratum with n rows, only rows
with u below a threshold p = min(1, (K + 10 sqrt(K) + 10) / n) are ranked.
The K smallest u always lie below p when at least K candidates exist;
strata with too few candidates (rare) are retried with a higher threshold,
so the result is exact, never a capped or partial sample.

Only a hash and a count of each row are shuffled for this; whole rows are looked up for the candidates alone.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.headers import quote
from starmart.operators.star import COPIES, line_copies
from starmart.session import saved

#: Which of the rows that a row stands for was drawn, from 1.
COPY = "COPY"

#: Equal rows are numbered in runs of this length.
RUN = 10_000


def stratified_sample(df: DataFrame, stratum: Column, k: int, seed: int) -> DataFrame:
    """Up to ``k`` rows per value of ``stratum`` (rows with a null stratum dropped).

    If ``df`` has a column LINECOPIES, a row stands for so many rows, each of which can be drawn.  The column
    COPY then says which of them it was.
    """
    if k < 0:
        raise ValueError("k must be 0 or more")
    columns = [F.col(quote(c)) for c in df.columns]
    keyed = df.select("*", stratum.alias("__stratum"), F.xxhash64(*columns).alias("__h"), line_copies(df).alias("__m")) \
        .where(F.col("__stratum").isNotNull())
    # One narrow row per distinct row: how many rows are equal to it.
    equal = saved(keyed.groupBy("__stratum", "__h").agg(F.sum("__m").alias("__m")), "sample-counts")
    sizes = equal.groupBy("__stratum").agg(F.sum("__m").alias("__n"))
    unit = F.pmod(F.xxhash64("__h", "__i", F.lit(seed)), F.lit(1 << 52)) / F.lit(float(1 << 52))
    margin = k + 10 * math.sqrt(k) + 10
    factor = 1.0
    chosen = None
    pending = sizes
    while True:  # ends at the latest when every row is a candidate
        limits = pending.withColumn("__p", F.least(F.lit(1.0), F.lit(margin * factor) / F.col("__n")))
        candidates = _numbered(equal.join(limits, "__stratum")).withColumn("__u", unit).where(F.col("__u") <= F.col("__p"))
        counted = saved(candidates.withColumn("__c", F.count(F.lit(1)).over(Window.partitionBy("__stratum"))), "sample-candidates")
        complete = counted.where((F.col("__c") >= F.lit(k)) | (F.col("__p") >= 1.0))
        ranked = complete.withColumn("__r", F.row_number().over(
            Window.partitionBy("__stratum").orderBy("__u", "__h", "__i"))).where(F.col("__r") <= k)
        chosen = ranked if chosen is None else chosen.unionByName(ranked)
        short = counted.where((F.col("__c") < F.lit(k)) & (F.col("__p") < 1.0)).select("__stratum").distinct()
        if short.isEmpty():
            break
        pending = sizes.join(short, "__stratum")
        factor *= 4
    chosen = chosen.select("__stratum", "__h", "__i")
    # Each drawn number belongs to one of the rows with its hash, in the order of their values.
    among = Window.partitionBy("__stratum", "__h").orderBy(*columns).rowsBetween(Window.unboundedPreceding, 0)
    found = (keyed.join(F.broadcast(chosen.select("__stratum", "__h").distinct()), ["__stratum", "__h"], "left_semi")
             .withColumn("__upto", F.sum("__m").over(among)))
    rows = found.join(chosen, ["__stratum", "__h"]).where("__i > __upto - __m AND __i <= __upto")
    if COPIES not in df.columns:
        return rows.select(*columns)
    return rows.select(*[F.col(quote(c)) for c in df.columns if c != COPIES], (F.col("__i") - F.col("__upto") + F.col("__m")).alias(COPY))


def _numbered(equal: DataFrame) -> DataFrame:
    """Each row as often as ``__m`` says, numbered from 1 in ``__i``."""
    runs = equal.withColumn("__from", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("__m"), F.lit(RUN).cast("bigint"))))
    return runs.withColumn("__i", F.explode(F.sequence("__from", F.least(F.col("__from") + RUN - 1, "__m"))))
