"""Remove passages of words that an earlier document already has.

Passages are found level by level. Runs of half the length that occur in one document alone cannot be part
of a repeated passage; only where a half repeats is it extended to the whole length, and only whole
lengths that still repeat count. At the first level it is enough to look at some of the halves: those with
the least hash among all halves of a window. Equal windows pick the same ones, so none is missed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm import texts
from flightlens.plans import workspace

WINDOW = 50


def picked(hashes: np.ndarray, last_start: np.ndarray, window: int, part: int) -> np.ndarray:
    """Places whose hash is the least of some window.

    `hashes` has one entry per run of `part` elements, and a window is `window` elements long.
    `last_start` tells for each place the last start of a window in the same document.
    """
    width = window - part + 1
    if len(hashes) < width:
        return np.zeros(0, np.int64)
    least = texts.sliding(np.minimum, hashes, width)
    least[np.arange(len(least)) > last_start[: len(least)]] = 0
    beside = np.zeros(width - 1, np.uint64)
    return np.flatnonzero(texts.sliding(np.maximum, np.concatenate((beside, least, beside)), width) == hashes)


class Words:
    """The words of a piece of a text column, with hashes of any runs of them."""

    def __init__(self, column: pa.Array, window: int):
        self.data, offsets = texts.bytes_of(column)
        self.start, self.end, self.first = texts.words_of(self.data, offsets)
        self.run = texts.SpanHasher(texts.SpanHasher(texts.byte_codes(self.data))(self.start, self.end))
        self.row = np.repeat(np.arange(len(column)), np.diff(self.first))
        self.last_start = self.first[1:][self.row] - window

    def digests(self, keep: np.ndarray) -> list[str]:
        """SHA-256 of each row's kept words, joined by single spaces."""
        size = np.where(keep, self.end - self.start + 1, 0)
        chosen = np.flatnonzero(keep)
        joined = self.data[np.minimum(texts.ragged(self.start[chosen], size[chosen]), len(self.data) - 1)] if len(chosen) else np.zeros(0, np.uint8)
        joined[np.cumsum(size[chosen]) - 1] = 0x20
        ends = np.concatenate(([0], np.cumsum(size)))[self.first]
        view = memoryview(joined)
        return [hashlib.sha256(view[a: max(a, b - 1)]).hexdigest() for a, b in zip(ends[:-1], ends[1:])]


def _ragged_lists(values: np.ndarray, rows: np.ndarray, n: int, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(n + 1)), pa.int32()), pa.array(values).cast(kind))


def remove_repeated(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """Word counts and digests of all documents without the passages that a smaller doc_id has.

    A word goes if some run of `window` words that covers it also starts in a document with a smaller
    doc_id; runs are judged on the input. Returns doc_id, n_words, n_removed, kept_sha256. Null and empty
    texts have no words. Doc_ids are unique and not null; other columns are ignored.
    """
    spark, part = documents.sparkSession, window // 2
    own = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in texts.pieces(batches):
            w = Words(piece.column("text"), window)
            n = len(w.start)
            at = np.arange(max(0, n - part + 1))
            halves = w.run(at, at + part)
            chosen = picked(halves, w.last_start, window, part)
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(np.diff(w.first)), texts.as_long(w.run(w.first[:-1], w.first[1:])), pa.array(w.digests(np.ones(n, bool))),
                 _ragged_lists(halves[chosen].view(np.int64), w.row[chosen], len(piece), pa.int64())],
                names=["doc_id", "n_words", "content", "sha", "halves"])

    def kept(df: DataFrame, name: str) -> DataFrame:
        path = workspace.fresh(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    facts = kept(own.mapInArrow(describe, "doc_id long, n_words long, content long, sha string, halves array<long>"), "word-runs")
    # A copy of an earlier document goes as a whole; it has nothing that others could not find in the earlier one.
    long = facts.where(F.col("n_words") >= window)
    firsts = long.groupBy("content", "n_words").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n"))
    copied = firsts.where("n > 1").select("content", "n_words", F.col("doc_id").alias("original"))
    copies = kept(long.select("doc_id", "content", "n_words").join(copied, ["content", "n_words"]).where("doc_id > original").select("doc_id"), "copies")

    halves = long.join(copies, "doc_id", "left_anti").select("doc_id", F.explode("halves").alias("half"))
    twice = lambda df, key: df.groupBy(key).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").drop("last")
    extend = halves.join(twice(halves, "half").drop("first"), "half").groupBy("doc_id").agg(F.collect_set("half").alias("halves"))
    open_ = kept(own.join(extend, "doc_id"), "open-documents")

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in texts.pieces(batches):
            w = Words(piece.column("text"), window)
            n = len(w.start)
            at = np.arange(max(0, n - part + 1))
            hit = np.isin(w.run(at, at + part), piece.column("halves").flatten().to_numpy().view(np.uint64))
            near = np.concatenate(([0], np.cumsum(hit)))
            start = np.arange(max(0, n - window + 1))
            start = start[(start <= w.last_start[: len(start)]) & (near[start + window - part + 1] > near[start])]
            ids = piece.column("doc_id").to_numpy()
            yield pa.RecordBatch.from_arrays([texts.as_long(w.run(start, start + window)), pa.array(ids[w.row[start]]), pa.array(start - w.first[w.row[start]], pa.int32())],
                                             names=["whole", "doc_id", "place"])

    windows = kept(open_.mapInArrow(whole, "whole long, doc_id long, place int"), "windows")
    covered = (windows.join(twice(windows, "whole"), "whole").where("doc_id > first")
               .groupBy("doc_id").agg(F.collect_list("place").alias("places")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in texts.pieces(batches):
            w = Words(piece.column("text"), window)
            places = piece.column("places")
            row = np.repeat(np.arange(len(piece)), places.value_lengths().to_numpy())
            start = w.first[row] + places.flatten().to_numpy()
            edge = np.bincount(start, minlength=len(w.start) + 1) - np.bincount(start + window, minlength=len(w.start) + 1)
            keep = np.cumsum(edge)[:-1] == 0
            gone = np.bincount(w.row[~keep], minlength=len(piece))
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(gone), pa.array(w.digests(keep))], names=["doc_id", "gone", "cut_sha"])

    changed = open_.select("doc_id", "text").join(covered, "doc_id").mapInArrow(cut, "doc_id long, gone long, cut_sha string")
    whole_copies = copies.withColumn("gone", F.lit(None).cast("long")).withColumn("cut_sha", F.sha2(F.lit("").cast("binary"), 256))
    return (facts.select("doc_id", "n_words", "sha").join(changed.unionByName(whole_copies), "doc_id", "left")
            .select("doc_id", "n_words", F.when(F.col("cut_sha").isNull(), 0).otherwise(F.coalesce("gone", "n_words")).alias("n_removed"),
                    F.coalesce("cut_sha", "sha").alias("kept_sha256")))
