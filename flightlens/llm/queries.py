"""Runnable queries: each reads its tables from a folder and applies one operator to all rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.llm import length_buckets, line_templates, nearest_vectors, ngram_join, piece_encoding, quality_rules, repeated_bytes, repeated_windows, toxicity, warc_archive, weighted_fingerprints
from flightlens.plans import workspace


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def encode_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document under the 32k merge vocabulary in TOKENIZER_DIR."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_encoding.encoding_digests(_table(spark, folder, "documents"), model)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages as WARC archives, read them back, and list the records."""
    archives = workspace.fresh(spark, "archives")
    warc_archive.write_archives(_table(spark, folder, "pages"), archives)
    return warc_archive.read_archives(spark, archives, payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches, by inner product, of every fiftieth embedding among all others."""
    vectors = nearest_vectors.whole_vectors(_table(spark, folder, "embeddings"))
    return nearest_vectors.top_k(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a classifier chain fitted on a sample of the labelled ones."""
    documents = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels")
    models = [] if labels.isEmpty() else toxicity.train(documents, labels)
    return toxicity.score(documents.select("doc_id", "text"), models).select(
        "doc_id", (F.col("p_toxic") >= 0.5).alias("toxic"), "p_toxic", "p_quality")


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted fingerprints of every document and of an edited version, with their likeness."""
    return weighted_fingerprints.compare_edited(_table(spark, folder, "documents"))


def drop_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    return line_templates.drop_recurring(_table(spark, folder, "documents"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The length bucket and batch of every document."""
    return length_buckets.pack(_table(spark, folder, "documents"))


def remove_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the strings of 400 bytes that occur anywhere else."""
    return repeated_bytes.removal_digests(_table(spark, folder, "documents"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the runs of 50 words that an earlier document has."""
    return repeated_windows.remove_repeated(_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return ngram_join.near_duplicates(_table(spark, folder, "documents"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document and whether it reads like ordinary prose of its language."""
    return quality_rules.judge(_table(spark, folder, "documents"))
