"""Near-duplicate documents: an exact Jaccard join of word shingle sets.

All sets are kept in one global order, rare shingles first. Sets similar enough must then share one of their
first shingles, so only sets that do are compared. Those that meet the same set form a prefix tree: sets
with a common beginning share the overlap counted so far, and a branch ends as soon as the lengths that
remain cannot make up the missing overlap.

Documents with equal sets are one node. What is wanted are groups, not pairs: each node is first compared
with the two outermost holders of every shared shingle, and after that only with nodes of other groups. A
large group first speaks through a few of its nodes: most of what belongs to it joins there, and only the
rest is compared with more of them and at last with all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm import texts
from flightlens.llm.components import components
from flightlens.plans import workspace

WORDS = 5
PERCENT = 80
ROWS = 1024  # texts handled at once: 10 bits of a sort key
HASH_BITS = 49
BUCKETS = 1 << 16
MEMBERS = 500  # sets in one prefix tree's share of work, about
VOICES = 64  # nodes that speak for a large group at first, about
FIRST = 4  # shared shingles by which a pair is found


def shingle_sets(column: pa.Array, levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text in global order, one text after the other, and each text's first place.

    A shingle is a 49-bit hash below the level of its bucket; `levels` are higher for frequent shingles.
    """
    data, offsets = texts.bytes_of(column)
    start, end, first = texts.words_of(data, offsets)
    run = texts.SpanHasher(texts.SpanHasher(texts.byte_codes(data, lower=True))(start, end))
    n = np.diff(first)
    count = np.where(n > WORDS, n - WORDS + 1, np.minimum(n, 1))
    row = np.repeat(np.arange(len(n)), count)
    at = texts.ragged(first[:-1], count)
    h = run(at, at + np.minimum(n, WORDS)[row]) >> np.uint64(64 - HASH_BITS)
    h |= levels[h & np.uint64(BUCKETS - 1)] << np.uint64(HASH_BITS) | row.astype(np.uint64) << np.uint64(54)
    h.sort()
    h = h[np.concatenate((np.ones(min(1, len(h)), bool), h[1:] != h[:-1]))]
    return h & np.uint64((1 << 54) - 1), np.searchsorted(h >> np.uint64(54), np.arange(len(n) + 1))


def matches(sets: list[np.ndarray], probe: np.ndarray, percent: int = PERCENT) -> list[int]:
    """Which of `sets` are similar enough to `probe`: a walk through their prefix tree.

    In lexicographic order the sets are the leaves of the tree from left to right, and what two
    neighbours have in common at the beginning is their shared path.
    """
    out, path, overlap = [], probe[:0], np.zeros(1, np.int64)  # overlap after each step of the path
    for i in sorted(range(len(sets)), key=lambda i: sets[i].astype(">u8").tobytes()):
        own, m = sets[i], len(probe)
        need = -(-percent * (len(own) + m) // (100 + percent))
        most = min(len(own), len(path), len(overlap) - 1)
        differ = np.flatnonzero(own[:most] != path[:most])
        overlap = overlap[: (differ[0] if len(differ) else most) + 1]
        while (depth := len(overlap) - 1) < len(own):
            rest = min(len(own) - depth, m - int(np.searchsorted(probe, own[depth])))
            if overlap[-1] + rest < need:
                break
            step = own[depth: depth + 256]
            at = np.minimum(np.searchsorted(probe, step), m - 1)
            overlap = np.concatenate((overlap, overlap[-1] + np.cumsum(probe[at] == step)))
        else:
            if overlap[-1] >= need:
                out.append(i)
        path = own
    return out


def near_duplicates(documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest doc_id that links lead to.

    Documents link when their sets of five-word shingles (A-Z in lower case) have at least `percent`
    hundredths of their union in common. A text of fewer words is one shingle; null, empty and blank texts
    have none and link with nothing. Doc_ids are unique and not null; other columns are ignored.
    """
    spark = documents.sparkSession
    own = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def kept(df: DataFrame, name: str) -> DataFrame:
        path = workspace.fresh(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    def identity(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Equal for equal sets, whatever the levels."""
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(texts.mix(shingles & np.uint64((1 << HASH_BITS) - 1)))))
        return texts.mix(total[first[1:]] - total[first[:-1]] + np.diff(first).astype(np.uint64))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, flat, counts = ["doc_id", "n", "node", "counts"], np.zeros(BUCKETS, np.uint64), np.zeros(BUCKETS, np.int64)
        for piece in texts.pieces(batches, rows=ROWS):
            shingles, first = shingle_sets(piece.column("text"), flat)
            counts += np.bincount((shingles & np.uint64(BUCKETS - 1)).astype(np.int64), minlength=BUCKETS)
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(np.diff(first)), texts.as_long(identity(shingles, first)), pa.nulls(len(piece), pa.list_(pa.int64()))], names=names)
        # The last row of a task has no document; it counts the shingles by bucket.
        yield pa.RecordBatch.from_arrays([pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.array([counts], pa.list_(pa.int64()))], names=names)

    facts = kept(own.mapInArrow(describe, "doc_id long, n long, node long, counts array<long>"), "shingle-sets")
    frequency = np.ones(BUCKETS)
    for r in facts.where("counts is not null").select(F.posexplode("counts").alias("b", "c")).groupBy("b").agg(F.sum("c").alias("c")).collect():
        frequency[r.b] += r.c
    levels = np.clip(np.rint(4 * np.log2(frequency / frequency.mean())), 0, 31).astype(np.uint64)
    facts = facts.where("n > 0").select("doc_id", "n", "node")

    def beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.uint64)  # copies within a task speak once
        for piece in texts.pieces(batches, rows=ROWS):
            shingles, first = shingle_sets(piece.column("text"), levels)
            n, node = np.diff(first), identity(shingles, first)
            _, once = np.unique(node, return_index=True)
            once = np.sort(once[~np.isin(node[once], seen) & (n[once] > 0)])
            seen = np.concatenate((seen, node[once]))
            size = n[once] - -(-percent * n[once] // 100) + 1
            at = texts.ragged(np.zeros(len(once), np.int64), size)
            yield pa.RecordBatch.from_arrays([texts.as_long(shingles[np.repeat(first[once], size) + at]), texts.as_long(np.repeat(node[once], size)), pa.array(np.repeat(n[once], size), pa.int32()),
                                              pa.array(np.repeat(n[once], size) - at, pa.int32())], names=["shingle", "node", "n", "rest"])

    begin = own.mapInArrow(beginnings, "shingle long, node long, n int, rest int")  # rest: shingles from this one on
    ends = [f(F.struct("node", "n")).alias(name) for f, name in ((F.min, "low"), (F.max, "high"))]
    held = begin.groupBy("shingle").agg(*ends).where("low.node < high.node")
    shared = kept(begin.join(held, "shingle").distinct(), "shared-shingles")

    sizes = kept(shared.select("node", "n").distinct().join(facts.groupBy("node").agg(F.min("doc_id").alias("doc_id")), "node"), "compared-sets")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub, probe = None, None
        for piece in texts.pieces(batches, rows=ROWS):
            shingles, first = shingle_sets(piece.column("text"), levels)
            sets = [shingles[a:b] for a, b in zip(first[:-1], first[1:])]
            hubs, others = piece.column("hub").to_pylist(), piece.column("other").to_pylist()
            starts = [i for i, o in enumerate(others) if o is None]
            found = []
            for a, b in zip([-1, *starts], [*starts, len(sets)]):
                if a >= 0:
                    hub, probe = hubs[a], sets[a]
                found += [(hub, others[a + 1 + i]) for i in matches(sets[a + 1: b], probe, percent)] if b > a + 1 else []
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], names=["a", "b"])

    def close(shares: DataFrame) -> DataFrame:
        """Those whose set sizes m and n are near enough."""
        return shares.where(F.least("m", "n") * 100 >= F.greatest("m", "n") * percent)

    def able(shares: DataFrame) -> DataFrame:
        """Pairs (hub, other) whose first shared shingles leave room for enough overlap.

        `shares` has a row for every shingle shared by two beginnings, with the sizes m and n of the sets and what
        each has from that shingle on. Of an overlap of k shingles, the first has k or more from it on in both
        sets, the second k - 1, and so forth. Beginnings need not hold all of the first few: shingles after a
        beginning can add at most their own number.
        """
        after = lambda c: F.ceil(F.col(c) * percent / 100) - 1
        need = F.ceil((F.col("n") + F.col("m")) * percent / (100 + percent))
        early = close(shares).where(F.least("rest", "left") > need - FIRST)
        return early.groupBy("hub", "other", "m", "n").count().where(F.col("count") >= F.least(F.lit(FIRST), need - F.greatest(after("n"), after("m")))).select("hub", "other")

    def linked(pairs: DataFrame) -> DataFrame:
        """The similar ones among pairs (hub, other)."""
        pairs = kept(pairs, "pairs")
        shares = pairs.groupBy("hub").agg(F.ceil(F.count("*") / MEMBERS).cast("int").alias("shares"))
        share = F.pmod(F.xxhash64("other"), F.col("shares")).cast("int").alias("share")
        heads = shares.select("hub", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"), F.lit(None).cast("long").alias("other"))
        places = heads.unionByName(pairs.join(shares, "hub").select("hub", share, "other"))
        # Each text is read once and goes only where its set is compared.
        rows = own.join(places.withColumn("node", F.coalesce("other", "hub")).join(sizes.select("node", "doc_id"), "node"), "doc_id").select("hub", "share", "other", "text")
        rows = rows.repartition("hub", "share").sortWithinPartitions("hub", "share", F.asc_nulls_first("other"))
        return kept(rows.select("hub", "other", "text").mapInArrow(compare, "a long, b long"), "links")

    beside = lambda end: shared.select(F.col(f"{end}.node").alias("hub"), F.col("node").alias("other"), F.col(f"{end}.n").alias("m"), "n")
    outer = beside("low").union(beside("high")).where("hub <> other")
    # A hub stands for few of the shingles that it shares, so their number tells nothing here.
    links = linked(close(outer).select("hub", "other").distinct())
    groups = components(links)

    # Nodes of different groups that share enough of their beginnings.
    left, voices, large = shared.select("shingle", "node", "n", "rest", F.lit(False).alias("heard")), VOICES, True
    while large:
        crowds = groups.groupBy("component").agg(F.count("*").alias("members")).where(F.col("members") > voices)
        large = not crowds.isEmpty()
        chosen = F.pmod(F.xxhash64("node"), F.lit(1 << 30)) / (1 << 30) * F.col("members") < voices
        grouped = left.join(groups.join(crowds, "component", "left"), "node", "left").select(
            "shingle", "node", "n", "rest", "heard", F.coalesce("component", "node").alias("own"), (F.col("heard") | F.coalesce(chosen, F.lit(True))).alias("speaks"))
        mixed = grouped.groupBy("shingle").agg(F.min("own").alias("x"), F.max("own").alias("y")).where("x < y").select("shingle")
        left = kept(grouped.join(mixed, "shingle"), "ungrouped")
        speakers = left.where("speaks").select("shingle", "node", "n", "rest", "heard", "own")
        crossing = speakers.join(speakers.toDF("shingle", "other", "m", "left", "known", "theirs"), "shingle").where("own < theirs and not (heard and known)")
        links = links.union(linked(able(crossing.withColumnRenamed("node", "hub"))))
        groups = components(links)
        left, voices = left.select("shingle", "node", "n", "rest", F.col("speaks").alias("heard")), voices * 16

    named = facts.join(groups, "node", "left").select("doc_id", F.coalesce("component", "node").alias("own"))
    smallest = named.groupBy("own").agg(F.min("doc_id").alias("component_id"))
    found = named.join(smallest, "own").select("doc_id", "component_id").join(facts.select("doc_id", "n"), "doc_id")
    return own.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
