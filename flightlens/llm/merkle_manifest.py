"""A Merkle manifest of a document table: proves which rows it held, and that a row is unchanged.

Documents of one language, by ascending doc_id, are the leaves of a binary hash tree; the roots of all
languages are the leaves of a last tree. Trees are cut into aligned subtrees of BLOCK_LEVELS levels. Each
subtree is one row of the manifest, with its hashes in van Emde Boas layout: the upper half of the levels
first, then every lower half as a whole, and so on within each. A path from a leaf to the root then touches
few neighbouring stretches, whatever the size of a page or cache line. Subtree roots are the leaves of the next
layer of subtrees, so that the work of a task is bounded and a tree of any size needs few layers.

All hashes are SHA-256, and their inputs are hashes in lower-case hexadecimal, concatenated.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.llm.ranks import numbered

BLOCK_LEVELS = 10  # a subtree has up to 1024 leaves and 64 KB of hashes
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
BLOCK = "tree long, block long, height int, width int, root string, nodes binary"


@cache
def layout(levels: int) -> np.ndarray:
    """Where each node of a full binary tree is stored; nodes are numbered from the root down, level by level."""
    if levels == 1:
        return np.zeros(1, np.int64)
    upper, lower = levels // 2, levels - levels // 2
    top, bottom = layout(upper), layout(lower)
    place = np.empty((1 << levels) - 1, np.int64)
    place[: len(top)] = top
    tree = np.arange(1 << upper)[:, None]
    for level in range(lower):
        row = np.arange(1 << level)
        place[(1 << upper + level) - 1 + (tree << level) + row] = len(top) + tree * len(bottom) + bottom[(1 << level) - 1 + row]
    return place


def parent_hash(*children: str) -> str:
    return hashlib.sha256("".join(children).encode()).hexdigest()


def subtree(leaves: list[str], height: int) -> tuple[str, bytes]:
    """The root of `height` levels above the leaves, and all hashes in their layout; absent nodes are zero."""
    place, level = layout(height + 1), leaves
    nodes = np.zeros((len(place), 32), np.uint8)
    for depth in range(height, -1, -1):
        nodes[place[(1 << depth) - 1: (1 << depth) - 1 + len(level)]] = np.frombuffer(bytes.fromhex("".join(level)), np.uint8).reshape(-1, 32)
        if depth:
            level = [parent_hash(*level[i: i + 2]) for i in range(0, len(level), 2)]
    return level[0], nodes.tobytes()


def path(nodes: bytes, height: int, width: int, leaf: int) -> str:
    """The siblings from a leaf of a subtree up to its root.

    One entry per level: `l` or `r` for the sibling's side and its hash, or a dot if there is none.
    """
    place, steps = layout(height + 1), []
    for up in range(height):
        beside = leaf >> up ^ 1
        if beside << up < width:
            at = 32 * int(place[(1 << height - up) - 1 + beside])
            steps.append("rl"[beside < leaf >> up] + nodes[at: at + 32].hex())
        else:
            steps.append(".")
    return "".join(steps)


def fold(leaf: str, steps: str) -> tuple[str, str]:
    """The root that a leaf and its siblings give, and the hash of the siblings."""
    at, siblings = 0, []
    while at < len(steps):
        if steps[at] == ".":
            leaf, at = parent_hash(leaf), at + 1
        else:
            beside = steps[at + 1: at + 65]
            leaf = parent_hash(beside, leaf) if steps[at] == "l" else parent_hash(leaf, beside)
            siblings.append(beside)
            at += 65
    return leaf, parent_hash(*siblings)


def steps_up(block: dict, levels: int, leaf: int) -> str:
    """The siblings from a leaf of a subtree up to the very top."""
    return path(block["nodes"], min(block["height"], levels), block["width"], leaf) + block["steps"]


def leaf_hashes(documents: DataFrame) -> DataFrame:
    """doc_id, lang and the hash of each row's FIELDS: `-` for null, else byte count, colon and value."""
    def part(name: str) -> F.Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "lang", F.sha2(F.concat(*map(part, FIELDS)).cast("binary"), 256).alias("leaf"))


def _height(n: str) -> F.Column:
    """Levels above n leaves."""
    return F.when(F.col(n) > 1, F.length(F.bin(F.col(n) - 1))).otherwise(0).cast("int")


def _grow(nodes: DataFrame, folder: str, levels: int) -> int:
    """Write the subtrees above nodes (tree, place, hash, height) layer by layer; returns the number of layers."""
    def run(key: tuple, rows: pa.Table) -> pa.Table:
        tree, block = (k.as_py() for k in key)
        rows = rows.sort_by("place")
        height, n = rows.column("height")[0].as_py(), rows.num_rows
        root, stored = subtree(rows.column("hash").to_pylist(), min(height, levels))
        return pa.table({"tree": [tree], "block": [block], "height": pa.array([height], pa.int32()), "width": pa.array([n], pa.int32()), "root": [root], "nodes": pa.array([stored], pa.binary())})

    layer = 0
    while True:
        (nodes.withColumn("block", F.shiftright("place", levels)).repartition("tree", "block").groupBy("tree", "block").applyInArrow(run, BLOCK)
         .write.parquet(f"{folder}/layer-{layer}"))
        done = nodes.sparkSession.read.parquet(f"{folder}/layer-{layer}")
        nodes = done.where(F.col("height") > levels).select("tree", F.col("block").alias("place"), F.col("root").alias("hash"), (F.col("height") - levels).alias("height"))
        layer += 1
        if nodes.isEmpty():
            return layer


class Manifest:
    """A written manifest. Tables in `folder`: leaves, languages, and the subtrees of both kinds of trees by layer."""

    def __init__(self, spark: SparkSession, folder: str, layers: int, top_layers: int, levels: int):
        self.spark, self.folder, self.levels = spark, folder, levels
        self.layers = [self._table(f"trees/layer-{k}") for k in range(layers)]
        self.top_layers = [self._table(f"top/layer-{k}") for k in range(top_layers)]

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")

    @property
    def leaves(self) -> DataFrame:
        """doc_id, leaf, tree (the language's number) and place of every document."""
        return self._table("leaves")

    def roots(self, layers: list[DataFrame]) -> DataFrame:
        """tree and root of every tree in some layers."""
        done = [x.where(F.col("height") <= self.levels).select("tree", "root") for x in layers]
        out = done[0]
        for x in done[1:]:
            out = out.union(x)
        return out

    def _steps(self, blocks: DataFrame) -> DataFrame:
        """tree, place and steps up to the very top of every leaf of some subtrees, whose own steps are known."""
        levels = self.levels

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for b in batch.to_pylist():
                    first, steps = b["block"] << levels, [steps_up(b, levels, i) for i in range(b["width"])]
                    yield pa.RecordBatch.from_arrays([pa.array([b["tree"]] * len(steps)), pa.array(range(first, first + len(steps))), pa.array(steps)], names=["tree", "place", "steps"])

        return blocks.mapInArrow(run, "tree long, place long, steps string")

    def _lowest(self, layers: list[DataFrame], above: DataFrame) -> DataFrame:
        """The lowest layer of subtrees with their steps; `above` holds each tree's steps from its own root on."""
        found = None
        for layer in reversed(layers):
            own = layer.where(F.col("height") <= self.levels).join(above, "tree")
            if found is not None:
                own = own.unionByName(layer.where(F.col("height") > self.levels).join(found.withColumnRenamed("place", "block"), ["tree", "block"]))
            found = self._steps(own)
        return own

    def verify(self, documents: DataFrame) -> DataFrame:
        """Whether documents are as they were when the manifest was written.

        Returns per document doc_id; leaf, subroot (of its language) and root as the manifest has them;
        proof_sha256, the hash of all siblings from leaf to root; folded_root, which follows from the document
        as it is now and those siblings; and verified, whether that is the root. For a document that
        the manifest lacks, verified is false and the rest null. Doc_ids are unique and not null; columns
        other than FIELDS are ignored. An empty table gives an empty result.
        """
        levels, top = self.levels, self.roots(self.top_layers)
        root = F.lit(next((r.root for r in top.collect()), None)).cast("string")  # one row
        languages = self._steps(self._lowest(self.top_layers, top.select("tree", F.lit("").alias("steps"))))
        above = languages.select(F.col("place").alias("tree"), "steps")
        blocks = self._lowest(self.layers, above).join(self.roots(self.layers).withColumnRenamed("root", "subroot"), "tree")
        claims = leaf_hashes(documents).select("doc_id", F.col("leaf").alias("now")).join(self.leaves, "doc_id", "left")

        def check(rows: pa.Table, block: pa.Table) -> pa.Table:
            b, inside = block.to_pylist()[0], (1 << levels) - 1
            folds = [fold(now, steps_up(b, levels, place & inside)) for place, now in zip(rows.column("place").to_pylist(), rows.column("now").to_pylist())]
            return pa.table([rows.column("doc_id"), rows.column("leaf"), pa.array([b["subroot"]] * len(folds), pa.string()),
                             *(pa.array([f[k] for f in folds], pa.string()) for k in (1, 0))], names=["doc_id", "leaf", "subroot", "proof_sha256", "folded_root"])

        known = (claims.where("tree is not null").withColumn("block", F.shiftright("place", levels)).groupBy("tree", "block")
                 .cogroup(blocks.groupBy("tree", "block")).applyInArrow(check, "doc_id long, leaf string, subroot string, proof_sha256 string, folded_root string"))
        null = F.lit(None).cast("string")
        unknown = claims.where("tree is null").select("doc_id", *(null.alias(c) for c in ("leaf", "subroot", "proof_sha256", "folded_root")))
        return known.union(unknown).select("doc_id", "leaf", "subroot", F.when(F.col("leaf").isNotNull(), root).alias("root"), "proof_sha256", "folded_root",
                                           F.coalesce(F.col("folded_root") == root, F.lit(False)).alias("verified"))


def write_manifest(documents: DataFrame, folder: str, levels: int = BLOCK_LEVELS) -> Manifest:
    """Write the manifest of documents under `folder`, which must not exist yet.

    Null languages come first, the others in bytewise order. An only document is its own tree. Doc_ids are
    unique and not null; columns other than FIELDS are ignored. An empty table has a manifest without
    roots, under which nothing verifies.
    """
    spark = documents.sparkSession
    numbered(documents.select("lang").distinct(), None, "lang").withColumnRenamed("place", "tree").write.parquet(f"{folder}/languages")
    named = spark.read.parquet(f"{folder}/languages").withColumnRenamed("lang", "of")
    leaves = leaf_hashes(documents).join(named, F.col("lang").eqNullSafe(F.col("of"))).select("doc_id", "leaf", "tree")
    numbered(leaves, "tree", "doc_id").write.parquet(f"{folder}/leaves")
    leaves = spark.read.parquet(f"{folder}/leaves")
    # Written, so that the planner knows their size and need not deal out a common language by its number.
    leaves.groupBy("tree").agg(F.count("*").alias("n")).select("tree", _height("n").alias("height")).write.parquet(f"{folder}/heights")
    layers = _grow(leaves.join(spark.read.parquet(f"{folder}/heights"), "tree").select("tree", "place", F.col("leaf").alias("hash"), "height"), f"{folder}/trees", levels)
    trees = Manifest(spark, folder, layers, 0, levels)
    roots = trees.roots(trees.layers)
    height = max(0, roots.count() - 1).bit_length()
    top = roots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.col("root").alias("hash"), F.lit(height).alias("height"))
    return Manifest(spark, folder, layers, _grow(top, f"{folder}/top", levels), levels)
