"""The training-data operators applied to the whole tables of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.llm import (clusters, forest, lengths, mixing, ngram_join, packing, personal_data, quality, secrets, sharding,
                          templates, topk, whitening)
from starmart.session import saved
from starmart.sources.tables import read_table


def highest_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """Every twentieth vector with the 20 others of highest integer inner product."""
    vectors = read_table(spark, folder, "embeddings")
    return _ranked(topk.exact_top_k(vectors, vectors.where("vec_id % 20 = 0"), k=20))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every fiftieth vector with the five nearest others found, by cosine."""
    vectors = read_table(spark, folder, "embeddings")
    return _ranked(forest.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), k=5))


def _ranked(found: DataFrame) -> DataFrame:
    return found.select(F.col("QUERY_ID").alias("query_id"), F.col("RANK").alias("rank"), F.col("ID").alias("vec_id"),
                        F.col("SCORE").alias("score"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's shingle count and the smallest document it is linked to."""
    found = ngram_join.near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.col("N_SHINGLES").alias("n_shingles"), F.col("COMPONENT_ID").alias("component_id"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality score, and whether its label was kept from the classifier."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    weights = quality.fit_quality(docs, read_table(spark, folder, "labels"))
    return quality.score_quality(docs, weights).select(
        "doc_id", quality.held_out().alias("held_out"), F.col("SCORE").alias("score"),
        (F.col("SCORE") >= 0.5).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return templates.extract_text(read_table(spark, folder, "pages")).select(
        F.col("PAGE").alias("page_id"), F.col("URL").alias("url"), F.col("TEXT").alias("text"),
        F.length("TEXT").cast("long").alias("n_chars"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mixture takes, in order of first use."""
    return mixing.mixing_plan(read_table(spark, folder, "documents")).select(
        F.col("ID").alias("doc_id"), F.col("SIZE").alias("size"), F.col("SOURCE_SIZE").alias("source_size"),
        F.col("TARGET").alias("target"), F.col("TAKEN").alias("taken"), F.col("POSITIONS").alias("positions"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document, or piece of a long one, in sequences of 4096 tokens."""
    pieces = packing.with_checksum(packing.cut(read_table(spark, folder, "documents")))
    return packing.pack(pieces).select(
        F.col("DOC").alias("doc_id"), F.col("PIECE").alias("piece"), F.col("START").alias("start"),
        F.col("LENGTH").alias("length"), F.col("IDS_CRC32").alias("ids_crc32"), F.col("SEQUENCE").alias("sequence_id"),
        F.col("OFFSET").alias("offset"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets per document: counts of the known forms, and the places of all."""
    found = secrets.find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))

    known = F.filter("SPANS", lambda x: x["kind"] != "random")
    return found.select("doc_id", *(_count(kind) for kind, *_ in secrets.FORMS),
                        F.sha2(_joined(known), 256).alias("base_sha256"), _joined(F.col("SPANS")).alias("spans"))


def _count(kind: str) -> Column:
    return F.size(F.filter("SPANS", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def mixture_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, and its place there; shards have equally many rows."""
    return sharding.interleaved_shards(read_table(spark, folder, "documents")).select(
        F.col("ID").alias("doc_id"), F.col("SIZE").alias("size"), F.col("TEXT_CRC32").alias("text_crc32"),
        F.lit("rows").alias("law"), F.col("SHARD").alias("shard"), F.col("SLOT").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def context_limit_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens that each context limit keeps."""
    totals = lengths.limit_totals(lengths.length_histogram(read_table(spark, folder, "documents")))
    return totals.select(*(F.col(c).alias(c.lower()) for c in totals.columns))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector of 64 components, with each cluster's inertia and a checksum of its centroid."""
    assigned, centroids = clusters.cluster_vectors(read_table(spark, folder, "embeddings"), dimensions=64)
    assigned = saved(assigned, "clusters")
    inertia = assigned.groupBy("CLUSTER").agg(F.sum("DISTANCE").alias("OWN"))  # one row per cluster
    every = Window.partitionBy(F.lit(1))
    checked = centroids.join(inertia, "CLUSTER").select(
        "CLUSTER", "OWN", F.sum("OWN").over(every).alias("ALL"), F.sha2(F.array_join("CENTROID", ","), 256).alias("SHA"))
    return assigned.join(F.broadcast(checked), "CLUSTER").select(
        F.col("ID").alias("vec_id"), F.col("CLUSTER").alias("cluster"), F.col("DISTANCE").alias("distance"),
        F.col("OWN").alias("cluster_inertia"), F.col("ALL").alias("inertia"), F.col("SHA").alias("centroid_sha256"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector on the 32 directions of greatest variance, each scaled to variance 1."""
    return whitening.whiten(read_table(spark, folder, "embeddings")).select(
        F.col("ID").alias("vec_id"), F.col("COMPONENT").alias("component"), F.col("N").alias("n"),
        F.col("DEVIATION").try_cast("long").alias("deviation"), F.col("WHITENED").alias("whitened"),
        F.col("EXPLAINED").alias("explained"), F.col("IDENTITY_ERROR").alias("identity_error"))


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data per document: counts of the plain kinds, and the places of all."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents"))
    plain = [kind.name for kind in personal_data.PLAIN]
    return found.select(
        F.col("ID").alias("doc_id"), *(_count(kind) for kind in plain),
        F.sha2(_joined(F.filter("SPANS", lambda x: x["kind"].isin(plain))), 256).alias("base_sha256"),
        _joined(F.col("SPANS")).alias("spans"))
