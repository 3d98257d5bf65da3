"""Corpus jobs: each reads its tables and applies one operator to all of them.

Rows are held out of training by a checksum of their id, so every run and
every scorer agrees on them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm import (
    centroid_clusters,
    decontamination,
    graph_search,
    language_id,
    piece_codec,
    quality,
    ranked_search,
    secret_scan,
    sharding,
    simhash,
    suffix_dedup,
    topk_search,
)
from feedlens.session import job
from feedlens.sources.tables import read_table


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a row: a checksum of its id, modulo `folds`."""
    return F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds))


def bounded_batches(spark: SparkSession) -> None:
    """Python tasks get texts in batches of few bytes, however long they are."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(2 << 20))


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    bounded_batches(spark)
    return read_table(spark, tables_dir, "documents")


@job
def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which benchmark items do training documents hold?"""
    return decontamination.find_contamination(
        documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark")
    )


@job
def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where do documents hold secrets?"""
    return secret_scan.scan_documents(documents(spark, tables_dir))


@job
def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are near copies of each other?"""
    return simhash.near_duplicates(documents(spark, tables_dir))


@job
def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where does each document go in a shuffle over 16 shards?"""
    return sharding.shard_documents(documents(spark, tables_dir))


@job
def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The token ids of every document, and a digest of what they decode to."""
    return piece_codec.round_trip(documents(spark, tables_dir))


@job
def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of each document without passages of 400 bytes or more
    that also stand elsewhere? Figures of the removal, then the text left."""
    cut = suffix_dedup.cut_repeats(documents(spark, tables_dir))
    return cut.select("doc_id", *suffix_dedup.removal_figures(), "text")


@job
def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the
    labels."""
    labels = read_table(spark, tables_dir, "labels")
    return quality.score_documents(documents(spark, tables_dir), labels, fold(F.col("doc_id"), 5) == 0)


@job
def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return topk_search.top_k_inner_products(vectors, F.pmod("vec_id", F.lit(50)) == 0)


@job
def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of those
    that state one."""
    return language_id.identify_languages(documents(spark, tables_dir), fold(F.col("doc_id"), 4) == 2)


@job
def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every vector, out of 16 after three rounds."""
    bounded_batches(spark)
    return centroid_clusters.cluster_vectors(read_table(spark, tables_dir, "embeddings"))


@job
def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors, by cosine, of every fiftieth vector."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return graph_search.nearest_neighbours(vectors, F.pmod("vec_id", F.lit(50)) == 0)


@job
def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.rank_documents(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
