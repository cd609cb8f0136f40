"""Shards that all hold the corpus's mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import with_running_total

SHARDS = 40


def interleaved_shards(docs: DataFrame, shards: int = SHARDS, seed: int = 13, id_col: str = "doc_id",
                       text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Assign every row to a shard so that all shards have the same mixture.

    Rows are shuffled by ``seed`` within their source and ranked; sorted by
    rank over source size, all sources spread evenly over the whole order,
    which is cut into ``shards`` runs.  Their row counts differ by one at most.

    Returns ID, SIZE (UTF-8 bytes and 16 for the row), TEXT_CRC32, SHARD and
    SLOT (from 0, without gaps).  A null text has no bytes and CRC-32 0; null ids, null
    sources and repeated rows are treated as any others.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    even = float(1 << 52)

    def spread(*columns: str):
        return F.pmod(F.xxhash64(*columns, F.lit(seed)), F.lit(1 << 52)) / F.lit(even)

    rows = docs.select(F.col(id_col).alias("ID"), F.col(source_col).alias("SOURCE"),
                       (F.octet_length(text) + 16).cast("long").alias("SIZE"), F.crc32(text).alias("TEXT_CRC32"))
    rows = rows.withColumn("PLACE", spread("ID", "TEXT_CRC32")).withColumn("ONE", F.lit(1))
    rows = with_running_total(rows, "SOURCE", "PLACE", "ID", "ONE", "ranks")
    # Small sources would otherwise all fall on the same fractions.
    fraction = (F.col("BEFORE") + spread("SOURCE")) / F.col("TOTAL")
    rows = rows.withColumn("PLACE", fraction).withColumn("ALL", F.lit(0)).drop("BEFORE", "TOTAL")
    rows = with_running_total(rows, "ALL", "PLACE", "ID", "ONE", "order")
    shard = F.floor(F.col("BEFORE") * shards / F.col("TOTAL"))
    first = F.ceil(F.col("SHARD") * F.col("TOTAL") / shards)
    return (rows.withColumn("SHARD", shard)
            .select("ID", "SIZE", "TEXT_CRC32", F.col("SHARD").cast("int").alias("SHARD"),
                    (F.col("BEFORE") - first).cast("long").alias("SLOT")))
