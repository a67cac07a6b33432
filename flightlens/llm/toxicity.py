"""Toxicity scores from a chain of linear classifiers.

The chain predicts its categories one after the other. Each model sees which telling words a text holds
and the probabilities of all earlier categories. In training those probabilities come from models that
have not seen the row (out-of-fold), so that later models learn from inputs as uncertain as those they
meet in use.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from flightlens.llm import texts

CATEGORIES = ("quality", "toxic")  # in the order of the chain; the last one decides
TRAINING_ROWS = 8000  # labelled rows that the chain is fitted on, at most
FEATURES = 1 << 20
STEM_BYTES = (4, 5, 6)  # word beginnings of so many bytes stand for all inflected forms
TELLING = 512  # words and stems that a model looks at, at most
MIN_SCORE = 4.0  # how many standard deviations from chance a telling word must be
FOLDS = 4
RIDGE = 1.0
_NO_LETTER = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])


def term_ids(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words and stems of all rows, and the row of each; repeats included."""
    data, offsets = texts.bytes_of(column)
    start, end, first = texts.words_of(data, offsets, _NO_LETTER)
    row = np.repeat(np.arange(len(column)), np.diff(first))
    span = texts.SpanHasher(texts.byte_codes(data, lower=True))
    ids, rows = [span(start, end)], [row]
    for n in STEM_BYTES:
        long = np.flatnonzero(end - start > n)
        ids.append(span(start[long], start[long] + n) ^ np.uint64(n))
        rows.append(row[long])
    return (np.concatenate(ids) & np.uint64(FEATURES - 1)).astype(np.int64), np.concatenate(rows)


@dataclass
class LinearModel:
    """A logistic regression on the presence of telling terms and on earlier probabilities."""

    terms: np.ndarray
    weights: np.ndarray  # intercept, terms, earlier categories

    def predict(self, ids: np.ndarray, rows: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        return _probability(_inputs(self.terms, ids, rows, earlier) @ self.weights)


def _probability(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _inputs(terms: np.ndarray, ids: np.ndarray, rows: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    """One line per row of `earlier`: 1, the presence of each term, the earlier probabilities."""
    column = np.zeros(FEATURES, np.int64)
    column[terms] = np.arange(1, len(terms) + 1)
    at = column[ids]
    x = np.zeros((len(earlier), 1 + len(terms)))
    x[rows[at > 0], at[at > 0]] = 1
    x[:, 0] = 1
    return np.column_stack((x, earlier))


def fit(ids: np.ndarray, rows: np.ndarray, earlier: np.ndarray, label: np.ndarray) -> LinearModel:
    """Choose the terms that tell the label and fit their weights by Newton's method with a ridge penalty.

    `ids` and `rows` list each term of a row once.
    """
    n, rate = len(label), label.mean()
    seen = np.bincount(ids, minlength=FEATURES)
    positive = np.bincount(ids, label[rows], minlength=FEATURES)
    score = np.abs(positive - seen * rate) / np.sqrt(np.maximum(seen * rate * (1 - rate) * (1 - seen / n), 0) + 1)
    terms = np.argsort(-score, kind="stable")[:TELLING]
    terms = np.sort(terms[score[terms] >= MIN_SCORE])
    x = _inputs(terms, ids, rows, earlier)
    w, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], RIDGE)
    ridge[0] = 1e-3
    for _ in range(15):
        p = _probability(x @ w)
        slope = x.T @ (p - label) + ridge * w
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), slope)
    return LinearModel(terms, w)


def fit_chain(ids: np.ndarray, rows: np.ndarray, labels: np.ndarray) -> list[LinearModel]:
    """One model per column of `labels`; later ones learn from out-of-fold probabilities of earlier ones."""
    n = len(labels)
    fold, earlier, models = np.arange(n) % FOLDS, np.zeros((n, 0)), []
    for label in labels.T:
        models.append(fit(ids, rows, earlier, label))
        unseen = np.zeros(n)
        for k in range(FOLDS):
            own, place = fold == k, np.cumsum(fold != k) - 1
            if own.any() and not own.all():
                keep = ~own[rows]
                model = fit(ids[keep], place[rows[keep]], earlier[~own], label[~own])
                unseen[own] = model.predict(ids, rows, earlier)[own]
        earlier = np.column_stack((earlier, unseen))
    return models


def train(documents: DataFrame, labels: DataFrame, categories: tuple[str, ...] = CATEGORIES, rows: int = TRAINING_ROWS) -> list[LinearModel]:
    """Fit the chain on labelled documents; `labels` holds doc_id and a 0/1 column per category.

    Of more than `rows` labelled documents, those with the smallest hash of doc_id are used. Rows
    with a null label or without a document are left out. If none is left there is nothing to learn from,
    and the chain is empty. A table without any row is refused.
    """
    chosen = (labels.where(" and ".join(f"{c} is not null" for c in categories)).dropDuplicates(["doc_id"])
              .select("doc_id", *(F.col(c).cast("double").alias(c) for c in categories))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in texts.pieces(batches):
            ids, at = term_ids(piece.column("text"))
            pairs = np.unique(at << 20 | ids)
            ends = np.searchsorted(pairs, np.arange(len(piece) + 1) << 20)
            own = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(pairs & (FEATURES - 1), pa.int32()))
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), own, *(piece.column(c) for c in categories)], names=["doc_id", "terms", *categories])

    schema = "doc_id long, terms array<int>, " + ", ".join(f"{c} double" for c in categories)
    joined = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(F.broadcast(chosen), "doc_id")  # at most `rows` short rows
    sample = joined.select("doc_id", "text", *categories).mapInArrow(terms, schema).toArrow().sort_by("doc_id").combine_chunks()
    if not sample.num_rows:
        if labels.isEmpty():
            raise ValueError("there are no labels to learn from")
        return []
    lists = sample.column("terms").combine_chunks()
    at = np.repeat(np.arange(sample.num_rows, dtype=np.int32), np.diff(lists.offsets.to_numpy()))
    return fit_chain(lists.flatten().to_numpy(), at, np.column_stack([sample.column(c).to_numpy() for c in categories]))


def score(documents: DataFrame, models: list[LinearModel], categories: tuple[str, ...] = CATEGORIES) -> DataFrame:
    """All columns of documents and p_<category> double for every category.

    Null and empty texts are scored as texts without words. Repeated rows get equal scores. An empty chain
    tells nothing, so its scores are null.
    """
    names = [f"p_{c}" for c in categories]
    if not models:
        return documents.withColumns({n: F.lit(None).cast("double") for n in names})
    telling = np.zeros(FEATURES, bool)
    for m in models:
        telling[m.terms] = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in texts.pieces(batches):
            ids, rows = term_ids(piece.column("text"))
            keep = telling[ids]
            ids, rows, earlier = ids[keep], rows[keep], np.zeros((len(piece), 0))
            for m in models:
                earlier = np.column_stack((earlier, m.predict(ids, rows, earlier)))
            yield pa.RecordBatch.from_arrays([*piece.columns, *(pa.array(p) for p in earlier.T)], names=[*piece.schema.names, *names])

    schema = StructType([f for f in documents.schema.fields if f.name not in names])
    for n in names:
        schema = schema.add(n, DoubleType())
    return documents.select(*(f.name for f in schema.fields[: -len(names)])).mapInArrow(run, schema)
