"""Remove byte strings of some length that occur more than once in a corpus.

Suffixes are compared through a sample of them, as with a difference cover: any two equal strings of the
length asked for contain a sampled place at the same offset. Here the text itself picks the sample (the
least hash among the parts of a string), which keeps about one suffix in a hundred. Sampled suffixes
are named by their first bytes; names that occur once are settled. Where a name repeats, the other
suffixes are merged in: all strings that lean on that sample are compared side by side.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm import texts
from flightlens.llm.documents import with_texts
from flightlens.llm.repeated_windows import picked
from flightlens.plans import workspace

LENGTH = 400
PIECE_BYTES = 1 << 20  # a task holds some 200 times as much while it hashes them


class Samples:
    """The sampled places of a piece of text and the starts of strings that lean on each."""

    def __init__(self, column: pa.Array, length: int):
        self.data, self.offsets = texts.bytes_of(column)
        self.run = texts.SpanHasher(texts.byte_codes(self.data))
        n, part = len(self.data), length // 2
        row = np.repeat(np.arange(len(column)), np.diff(self.offsets))
        last_start = self.offsets[1:][row] - length
        at = np.arange(max(0, n - part + 1))
        names = self.run(at, at + part)
        self.place = picked(names, last_start, length, part)
        self.name, self.row = names[self.place], row[self.place]
        # A string leans on the least name it contains, the last one among equals.
        self.low, self.high = np.zeros(len(self.place), np.int64), np.full(len(self.place), -1)
        width = length - part + 1
        if len(names) >= width and len(self.place):
            start = np.arange(len(names) - width + 1)
            start = start[start <= last_start[: len(start)]]
            least = texts.sliding(np.minimum, names, width)[start]
            # Walk the sampled places from the right end of each string until its least name is met.
            at = np.searchsorted(self.place, start + width - 1, side="right") - 1
            left = np.flatnonzero(self.name[at] != least)
            while len(left):
                at[left] -= 1
                left = left[self.name[at[left]] != least[left]]
            first = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
            if len(start):
                self.low[at[first]] = start[first]
                self.high[at[first]] = start[np.append(first[1:], len(start)) - 1]


def _digests(data: np.ndarray, offsets: np.ndarray) -> list[str]:
    view = memoryview(np.ascontiguousarray(data))
    return [hashlib.sha256(view[a:b]).hexdigest() for a, b in zip(offsets[:-1], offsets[1:])]


def _cut(piece: pa.RecordBatch, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, row offsets and which bytes no repeated string covers; the piece lists runs of starts."""
    data, offsets = texts.bytes_of(piece.column("text"))
    runs = piece.column("runs")
    row = np.repeat(np.arange(len(piece)), pc.fill_null(runs.value_lengths(), 0).to_numpy(zero_copy_only=False))
    fields = runs.flatten()
    low, high = (offsets[row] + fields.field(k).to_numpy() for k in (0, 1))
    edge = np.bincount(low, minlength=len(data) + 1) - np.bincount(high + length, minlength=len(data) + 1)
    return data, offsets, np.cumsum(edge)[:-1] == 0


def repeated_runs(documents: DataFrame, length: int = LENGTH) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """What repeats in documents (doc_id, text).

    Returns facts (doc_id, n_bytes, sha), copies (doc_id of texts of at least `length` bytes that
    another document equals), open (doc_id, text): the texts that may hold other repeated strings, and
    runs (doc_id, runs): the first and last start, from 0, of consecutive repeated strings in these.
    """
    spark = documents.sparkSession
    own = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))

    def kept(df: DataFrame, name: str) -> DataFrame:
        path = workspace.fresh(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in texts.pieces(batches, limit=PIECE_BYTES):
            s = Samples(piece.column("text"), length)
            ends = pa.array(np.searchsorted(s.row, np.arange(len(piece) + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [piece.column("doc_id"), pa.array(np.diff(s.offsets)), pa.array(_digests(s.data, s.offsets)), pa.ListArray.from_arrays(ends, texts.as_long(s.name))],
                names=["doc_id", "n_bytes", "sha", "names"])

    facts = kept(own.mapInArrow(sample, "doc_id long, n_bytes long, sha string, names array<long>"), "byte-samples")
    long = facts.where(F.col("n_bytes") >= length)
    equal = long.groupBy("sha").agg(F.min("doc_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    copies = kept(long.select("doc_id", "sha").join(equal, "sha").select("doc_id", "original"), "equal-texts")

    # One of several equal texts stands for all.
    names = long.join(copies.where("doc_id > original"), "doc_id", "left_anti").select("doc_id", F.explode("names").alias("name"))
    again = names.groupBy("name").agg(F.count("*").alias("n")).where("n > 1").select("name")
    open_ = kept(own.join(names.join(again, "name").groupBy("doc_id").agg(F.collect_set("name").alias("names")), "doc_id"), "open-texts")

    def lean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in texts.pieces(batches, limit=PIECE_BYTES):
            s = Samples(piece.column("text"), length)
            use = np.flatnonzero((s.high >= s.low) & np.isin(s.name, piece.column("names").flatten().to_numpy().view(np.uint64)))
            low, high, row = s.low[use], s.high[use], s.row[use]
            size = high + length - low
            around = s.data[texts.ragged(low, size)]
            ends = pa.array(np.concatenate(([0], np.cumsum(size))), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [texts.as_long(s.name[use]), texts.as_long(s.run(low, low + size)), pa.Array.from_buffers(pa.binary(), len(use), [None, ends.buffers()[1], pa.py_buffer(around)]),
                 pa.array(piece.column("doc_id").to_numpy()[row]), pa.array(low - s.offsets[row])], names=["name", "content", "around", "doc_id", "low"])

    leaning = open_.mapInArrow(lean, "name long, content long, around binary, doc_id long, low long")
    places = kept(leaning, "leaning-strings")
    # Equal surroundings are compared once, however often they occur.
    distinct = places.groupBy("name", "content").agg(F.first("around").alias("around"), F.count("*").alias("n"))

    def compare(group: pa.Table) -> pa.Table:
        around = group.column("around").combine_chunks()
        data, offsets = texts.bytes_of(around.cast(pa.large_binary()).view(pa.large_string()))
        count = np.diff(offsets) - length + 1
        start = texts.ragged(offsets[:-1], count)
        _, which, n = np.unique(texts.SpanHasher(texts.byte_codes(data))(start, start + length), return_inverse=True, return_counts=True)
        of = np.repeat(np.arange(len(count)), count)
        again = (n[which] > 1) | (group.column("n").to_numpy() > 1)[of]
        opens = again & np.concatenate(([True], ~again[:-1] | (of[1:] != of[:-1])))
        closes = again & np.concatenate((~again[1:] | (of[1:] != of[:-1]), [True]))
        at = of[opens]
        return pa.table({"name": group.column("name").take(pa.array(at)), "content": group.column("content").take(pa.array(at)),
                         "from": start[opens] - offsets[at], "to": start[closes] - offsets[at]})

    def streams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come sorted by name; whole names are compared together, many at a time.
        held: list[pa.RecordBatch] = []
        for batch in texts.pieces(batches, "around", PIECE_BYTES):
            sorted_ = batch.column("name").to_numpy()
            cut = int(np.searchsorted(sorted_, sorted_[-1]))
            if cut or held and held[-1].column("name")[-1].as_py() != sorted_[0]:
                yield from compare(pa.Table.from_batches([*held, batch.slice(0, cut)])).to_batches()
                held = []
            held.append(batch.slice(cut))
        if held:
            yield from compare(pa.Table.from_batches(held)).to_batches()

    found = (distinct.repartition("name").sortWithinPartitions("name").select("name", "content", "around", "n")
             .mapInArrow(streams, "name long, content long, `from` long, `to` long"))
    runs = (places.select("name", "content", "doc_id", "low").join(found, ["name", "content"])
            .groupBy("doc_id").agg(F.collect_list(F.struct((F.col("low") + F.col("from")).alias("first"), (F.col("low") + F.col("to")).alias("last"))).alias("runs")))
    return facts.drop("names"), copies.select("doc_id"), open_.select("doc_id", "text"), runs


def removal_digests(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """What is left of each text when every byte of a repeated string of `length` bytes is removed.

    Repeats count within a document and across documents, overlaps too, and are judged on the input;
    none spans two documents. Returns doc_id, n_bytes, n_removed, n_spans (removed runs of bytes) and
    kept_sha256. Null counts as empty. Doc_ids are unique and not null; other columns are ignored.
    """
    facts, copies, open_, runs = repeated_runs(documents, length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in texts.pieces(batches, limit=PIECE_BYTES):
            data, offsets, keep = _cut(piece, length)
            left = np.concatenate(([0], np.cumsum(keep)))[offsets]
            begins = ~keep & np.concatenate(([True], keep[:-1]))
            begins[offsets[:-1][offsets[:-1] < len(data)]] = ~keep[offsets[:-1][offsets[:-1] < len(data)]]
            spans = np.diff(np.concatenate(([0], np.cumsum(begins)))[offsets])
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(np.diff(offsets) - np.diff(left)), pa.array(spans), pa.array(_digests(data[keep], left))],
                                             names=["doc_id", "gone", "spans", "left_sha"])

    changed = open_.join(runs, "doc_id").join(copies, "doc_id", "left_anti").mapInArrow(cut, "doc_id long, gone long, spans long, left_sha string")
    whole = copies.select("doc_id", F.lit(None).cast("long").alias("gone"), F.lit(1).cast("long").alias("spans"), F.sha2(F.lit("").cast("binary"), 256).alias("left_sha"))
    return facts.join(changed.union(whole), "doc_id", "left").select(
        "doc_id", "n_bytes", F.when(F.col("left_sha").isNull(), 0).otherwise(F.coalesce("gone", "n_bytes")).alias("n_removed"),
        F.coalesce("spans", F.lit(0)).alias("n_spans"), F.coalesce("left_sha", "sha").alias("kept_sha256"))


def remove_repeated(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """The documents, all columns kept, without the bytes of strings that occur more than once.

    As removal_digests, but with the texts themselves; a character that loses some of its bytes goes as a
    whole. Null texts stay null, a text without anything else becomes empty, and no row is dropped. A
    column n_chars is brought up to date.
    """
    _, copies, _, runs = repeated_runs(documents, length)

    @F.arrow_udf("string")
    def cut(text: pa.Array, runs: pa.Array) -> pa.Array:
        left = []
        for piece in texts.pieces([pa.RecordBatch.from_arrays([text, runs], names=["text", "runs"])], limit=PIECE_BYTES):
            data, offsets, keep = _cut(piece, length)
            ends = np.concatenate(([0], np.cumsum(keep)))[offsets]
            rest = data[keep].tobytes()
            left += [rest[a:b].decode("utf-8", "ignore") for a, b in zip(ends[:-1], ends[1:])]
        return pa.array(left, pa.string())

    # The texts travel once: the places to cut come to them.
    changes = (runs.join(copies, "doc_id", "left_anti").select("doc_id", F.lit(False).alias("_whole"), F.col("runs").alias("_runs"))
               .unionByName(copies.select("doc_id", F.lit(True).alias("_whole")), allowMissingColumns=True))
    return with_texts(documents, changes, lambda text: F.when(F.col("_whole"), "").when(F.col("_runs").isNotNull(), cut(text, "_runs")).otherwise(text))
