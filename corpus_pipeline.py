"""From raw documents to training batches: filter, deduplicate and pack a corpus.

Each stage takes (spark, docs, folder) and returns the documents it keeps, with their columns; the last one
returns the batches. `run` writes every stage's result and hands it to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flightlens.llm import length_buckets, line_templates, ngram_join, repeated_bytes, toxicity
from flightlens.plans import workspace

TOXIC_FROM = 0.5
PASSAGE_BYTES = 200  # passages of more than 50 words are hardly ever shorter


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier chain, fitted on the labelled ones, does not find toxic; all, if none is labelled."""
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    if labels.isEmpty():
        return docs
    models = toxicity.train(docs, labels)
    return toxicity.score(docs, models).where(f"coalesce(p_toxic, 0) < {TOXIC_FROM}").select(docs.columns)


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without lines whose template recurs across them."""
    return line_templates.drop_recurring(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near duplicates."""
    first = ngram_join.near_duplicates(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(docs.columns)


def remove_repeated_strings(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without long strings that occur more than once."""
    return repeated_bytes.remove_repeated(docs, PASSAGE_BYTES)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The length bucket, batch and place of every document."""
    return length_buckets.pack(docs)


STAGES = [
    ("toxicity", reject_toxic),
    ("line dedup", drop_recurring_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("suffix-array dedup", remove_repeated_strings),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in a folder and return the batches; no documents give no batches."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        path = workspace.fresh(spark, "corpus-" + name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
