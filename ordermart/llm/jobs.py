"""Corpus jobs over a table folder: each takes ``(spark, folder)``, reads the
whole ``documents`` or ``conversations`` table and returns its full result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.boilerplate import drop_site_boilerplate
from ordermart.llm.clustering import cluster_vectors
from ordermart.llm.conversations import format_conversations
from ordermart.llm.credentials import find_credentials
from ordermart.llm.decontamination import benchmark_hits
from ordermart.llm.language import held_out_languages
from ordermart.llm.language_model import score_documents
from ordermart.llm.lengths import context_limit_report
from ordermart.llm.lexical_search import rank_documents
from ordermart.llm.near_duplicates import simhash_groups
from ordermart.llm.packing import pack_documents
from ordermart.llm.quality import quality_verdicts
from ordermart.llm.similar_sets import similar_groups


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether it passes the quality rules."""
    return quality_verdicts(_table(spark, folder, "documents"))


def documents_without_site_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that their source repeats on many documents."""
    return drop_site_boilerplate(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 tokens."""
    pieces = pack_documents(_table(spark, folder, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a model of nine tenths of them."""
    return score_documents(_table(spark, folder, "documents"))


def token_length_report(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens within, above and cut at every length that occurs."""
    return context_limit_report(_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand inside benchmark passages, and the items they come from."""
    hits = benchmark_hits(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and group of every document."""
    groups = simhash_groups(_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Rendered text of every conversation that no other one continues."""
    return format_conversations(_table(spark, folder, "conversations"))


def document_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Credential spans of every document."""
    found = find_credentials(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans", "n_opaque", "n_copied")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, from trees of three quarters of them."""
    return held_out_languages(_table(spark, folder, "documents"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of every document by shared word pairs, and whether it is the one to keep."""
    groups = similar_groups(_table(spark, folder, "documents"))
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster and squared distance of every embedding, with its cluster's totals and centroid."""
    assigned, centroids = cluster_vectors(_table(spark, folder, "embeddings"))
    centroids = centroids.select(
        "cluster", F.col("inertia").alias("cluster_inertia"), F.lit(centroids.agg(F.sum("inertia")).first()[0]).cast("bigint").alias("inertia"),
        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))
    return assigned.join(F.broadcast(centroids), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
