"""Prepare a corpus for training: filter, remove near duplicates and secrets, mix and pack.

Each stage takes the documents that the one before kept.  All but the last
return the columns of ``documents``; the last returns token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import mixing, ngram_join, packing, quality, secrets
from starmart.llm.tables import broadcast_if_small, free_name
from starmart.session import saved
from starmart.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    weights = quality.fit_quality(docs, read_table(spark, folder, "labels"))
    score = free_name(docs, "SCORE")
    return quality.score_quality(docs, weights, score_col=score).where(F.col(score) >= 0.5).drop(score)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the smallest document of each group of near duplicates, once.

    Unrelated texts that share an id each stay.  Documents without an id are in
    no group and stay.
    """
    groups = saved(ngram_join.near_duplicates(docs, with_texts=True), "near-duplicates")
    # Texts without words are related to none but their own copies.
    group = F.when(F.col("N_SHINGLES") > 0, F.col("COMPONENT")).otherwise(F.col("TEXT_HASH")).alias("_group")
    kept = (groups.where("doc_id = COMPONENT_ID").groupBy("doc_id", group, "TEXT_HASH").count()
            .groupBy("doc_id", "_group").agg(F.min(F.struct("TEXT_HASH", "count")).alias("_first"))
            .select("doc_id", "_first.*"))
    key = ["doc_id", "TEXT_HASH"]
    once, often = (broadcast_if_small(kept.where(c).select(key)) for c in ("count = 1", "count > 1"))
    hashed = docs.withColumn("TEXT_HASH", F.xxhash64("text"))
    return (hashed.join(once, key, "left_semi")
            .unionByName(hashed.join(often, key, "left_semi").dropDuplicates(key))
            .unionByName(hashed.where("doc_id IS NULL")).select(*docs.columns))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace every secret by a mark; all documents stay, null and empty ones as they are."""
    spans = free_name(docs, "SPANS")
    return (secrets.redact(secrets.find_secrets(docs, spans_col=spans), spans_col=spans)
            .withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their targets, in training order.

    Documents without words are left out.  Rows that occur twice are each used as planned.
    """
    return mixing.mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document and their places in sequences of 4096 tokens.

    Every row is packed, repeated ones included; a document without text is only its end mark.
    """
    pieces = saved(packing.cut(docs).withColumn("ROW", F.monotonically_increasing_id()), "tokens")
    places = packing.pack(packing.with_checksum(pieces)).select("ROW", "SEQUENCE", "OFFSET")
    return pieces.join(broadcast_if_small(saved(places, "places")), "ROW").select(
        F.col("SEQUENCE").alias("sequence_id"), F.col("OFFSET").alias("offset"), F.col("DOC").alias("doc_id"),
        F.col("PIECE").alias("piece"), F.col("LENGTH").alias("length"), F.col("IDS").alias("ids"))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("n-gram Jaccard join", keep_one_of_near_duplicates),
    ("secret scans", mask_secrets),
    ("mixing sources to target weights", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``, storing what each one keeps."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, folder), "corpus")
    return docs
