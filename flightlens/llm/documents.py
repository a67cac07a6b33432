"""Giving documents new texts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_texts(documents: DataFrame, changes: DataFrame, text: Callable[[Column], Column]) -> DataFrame:
    """The documents with `text` applied to their texts, and n_chars, if there is one, brought up to date.

    `changes` has a doc_id and further columns that the new text may use, null for documents without
    changes. Columns of documents may have the same names.
    """
    rows = documents.select("doc_id", F.struct(*documents.columns).alias("_row")).join(changes, "doc_id", "left")
    new = rows.select("_row", text(F.col("_row.text")).alias("_text"))
    size = lambda: F.length("_text").cast(documents.schema["n_chars"].dataType)
    return new.select(*(F.col("_text").alias(c) if c == "text" else size().alias(c) if c == "n_chars" else F.col("_row")[c].alias(c) for c in documents.columns))
