"""Exact histogram of encoded lengths, with totals for every context limit."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.tables import slices
from starmart.llm.tokens import encoder, read_vocabulary
from starmart.session import ship_code


def length_histogram(docs: DataFrame, text_col: str = "text", vocabulary: str | None = None) -> DataFrame:
    """Documents by number of tokens: LENGTH and DOCUMENTS.

    Null and empty texts have no tokens and count under length 0.
    """
    spark = docs.sparkSession
    ship_code(spark)
    sent = spark.sparkContext.broadcast(read_vocabulary(vocabulary))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids = encoder(sent.value).encode(batch.column(0).to_pylist())
            yield pa.record_batch([pa.array([len(x) // 4 for x in ids], pa.int64())], ["LENGTH"])

    return docs.select(text_col).mapInArrow(measure, "LENGTH long").groupBy("LENGTH").agg(
        F.count("*").alias("DOCUMENTS"))


def limit_totals(histogram: DataFrame) -> DataFrame:
    """What each context limit keeps; a limit between two rows behaves like the lower one plus
    the missing tokens of LONGER documents.

    Per LENGTH as the limit: DOCUMENTS of just that length, LONGER documents,
    QUANTILE (share of documents that fit), TOTAL tokens of all documents
    and KEPT tokens when longer documents are cut at the limit.  The
    histogram has one row per distinct length, whatever the corpus's size.
    """
    from_longest = Window.orderBy(F.desc("LENGTH")).rowsBetween(Window.unboundedPreceding, 0)
    tokens = F.col("LENGTH") * F.col("DOCUMENTS")
    every = Window.orderBy(F.desc("LENGTH")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (histogram.select(
        "LENGTH", "DOCUMENTS",
        (F.sum("DOCUMENTS").over(from_longest) - F.col("DOCUMENTS")).alias("LONGER"),
        (F.sum(tokens).over(from_longest) - tokens).alias("_beyond"),
        F.sum("DOCUMENTS").over(every).alias("_documents"), F.sum(tokens).over(every).alias("TOTAL"))
        .select("LENGTH", "DOCUMENTS", "LONGER", (1 - F.col("LONGER") / F.col("_documents")).alias("QUANTILE"), "TOTAL",
                (F.col("TOTAL") - F.col("_beyond") + F.col("LONGER") * F.col("LENGTH")).alias("KEPT")))
