"""Conversations that begin alike: a trie of their shared prefixes, with what sharing saves in each branch.

A node is a distinct sequence of first turns. It is known by a 128-bit digest, so texts never leave the task
that reads them. Of all conversations that pass through a node, the smallest id owns it; what a conversation
owns is the end of its own path. Shards of conversations therefore hold every node once, along with
its ancestors, however many conversations share a beginning. Each shard gives its prefixes consecutive
slots by a minimal perfect hash, checks every slot's digest, and adds up flat arrays from the deepest turns
to the root. The sums of all shards make up the totals.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm import texts
from flightlens.plans import workspace

SHARD_ROWS = 200_000  # prefixes in a shard, or one conversation
CHUNK_IDS = 10_000  # conversation ids handed on as one piece of text
ROOT = bytes(16)


class Slots:
    """A minimal perfect hash of distinct 128-bit digests, an array of two numbers each.

    At every level, keys that have a place to themselves keep it, and the others try again at the next one.
    The place's rank among all kept places is the key's slot.
    """

    def __init__(self, keys: np.ndarray):
        self.levels, left, used = [], keys, 0
        while len(left):
            at = self._place(left, len(self.levels), 2 * len(left))
            alone = np.bincount(at, minlength=2 * len(left)) == 1
            self.levels.append((alone, used + np.cumsum(alone) - 1))
            used += int(alone.sum())
            left = left[~alone[at]]
        self.digest = np.zeros_like(keys)
        self.digest[self._slot(keys)] = keys

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (texts.mix(keys[:, 0] + texts.mix(keys[:, 1] + np.uint64(level))) % np.uint64(size)).astype(np.int64)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        slot = np.full(len(keys), -1)
        for level, (alone, rank) in enumerate(self.levels):
            open_ = np.flatnonzero(slot < 0)
            at = self._place(keys[open_], level, len(alone))
            slot[open_] = np.where(alone[at], rank[at], -1)
        return slot

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; raises KeyError if one is not in the table."""
        slot = self._slot(keys)
        if len(keys) and not (len(self.digest) and (self.digest[slot] == keys).all()):
            raise KeyError("no such prefix")
        return slot


def subtree_sums(node: np.ndarray, depth: np.ndarray, owned: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct nodes on some paths, the sums of `values` over each node's subtree, and its number of children.

    Rows are whole paths, one after the other, each from depth 0 down. `node` holds two numbers a row and
    `values` one column per sum. Only rows marked in `owned` count.
    """
    slots = Slots(np.unique(node, axis=0))
    slot, n = slots(node), len(slots.digest)
    parent, level = np.zeros(n, np.int64), np.zeros(n, np.int64)
    below = np.flatnonzero(depth > 0)
    parent[slot[below]] = slot[below - 1]
    level[slot] = depth
    sums = np.zeros((n, values.shape[1]), np.int64)
    np.add.at(sums, slot[owned], values[owned])
    children = np.bincount(parent[slot[owned & (depth > 0)]], minlength=n)
    by_level = np.argsort(level, kind="stable")
    ends = np.searchsorted(level[by_level], np.arange(level.max(initial=0) + 2))
    for d in range(len(ends) - 2, 0, -1):
        here = by_level[ends[d]: ends[d + 1]]
        np.add.at(sums, parent[here], sums[here])
    return slots.digest, sums, children


def _digests(column: pa.Array) -> np.ndarray:
    """Two numbers for each 16-byte value."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64).reshape(-1, 2)


def _runs(batches: Iterable[pa.RecordBatch], key: str, rows: int) -> Iterator[pa.Table]:
    """Sorted rows in tables of at least `rows` rows (the last one may have fewer) that never part equal keys."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column(key).to_numpy()
        cut = int(np.searchsorted(ids, ids[-1]))
        if sum(b.num_rows for b in held) + cut >= rows and (cut or held[-1].column(key)[-1].as_py() != ids[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)]).combine_chunks()
            held, batch = [], batch.slice(cut)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _id_lists(ends: DataFrame) -> DataFrame:
    """node and ends_sha256, the hash of the ascending conv_ids of each node in ends (node, conv_id), joined by commas.

    Ids are joined to pieces of text over ranges of rows, so a node that very many conversations end in is
    spread out; only the pieces are then hashed in order, one at a time.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, CHUNK_IDS):
                part = batch.slice(at, CHUNK_IDS)
                nodes, ids = part.column("node").to_pylist(), part.column("conv_id").to_pylist()
                starts = [i for i in range(len(ids)) if not i or nodes[i] != nodes[i - 1]]
                yield pa.RecordBatch.from_arrays([pa.array([nodes[i] for i in starts], pa.binary()), pa.array([ids[i] for i in starts], pa.int64()),
                                                  pa.array([",".join(map(str, ids[a:b])) for a, b in zip(starts, [*starts[1:], len(ids)])], pa.string())], names=["node", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, sha = None, hashlib.sha256()
        for batch in batches:
            done = []
            for node, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if node == now:
                    sha.update(b",")
                else:
                    done += [(now, sha.hexdigest())] if now is not None else []
                    now, sha = node, hashlib.sha256()
                sha.update(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], pa.binary()), pa.array([d[1] for d in done], pa.string())], names=["node", "ends_sha256"])
        if now is not None:
            yield pa.RecordBatch.from_arrays([pa.array([now], pa.binary()), pa.array([sha.hexdigest()])], names=["node", "ends_sha256"])

    pieces = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").select("node", "conv_id").mapInArrow(join, "node binary, first long, ids string")
    return pieces.repartition("node").sortWithinPartitions("node", "first").mapInArrow(digest, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one (depth 0) down.

    `turns` holds conv_id, turn, role and text. Turns are ordered by turn, nulls first, and by role and
    then in a fixed order where that leaves a tie; repeated rows are repeated turns. A null role or text counts as empty. Further
    conversations, which may have no turns, can be given by a table of conv_ids. Conv_ids are not null;
    other columns are ignored. Without conversations there are no rows.

    Returns conv_id (the smallest one of the node's members, the conversations that begin so), depth,
    parent_conv_id (of the parent; null for the root), n_convs (members), n_children, n_leaves (childless
    nodes in the subtree, the node included), saved_tokens (bytes of text that sharing every turn in the
    subtree would save) and ends_sha256 (hash of the ids of members without further turns).
    """
    spark = turns.sparkSession

    def kept(df: DataFrame, name: str) -> DataFrame:
        path = workspace.fresh(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    whole = F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(1).alias("is_turn"), F.col("turn").cast("long").alias("turn"),
                        role.alias("role"), F.left(F.sha2(whole.cast("binary"), 256), F.lit(32)).alias("digest"), F.octet_length(text).cast("long").alias("size"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(0).alias("is_turn")).distinct(), allowMissingColumns=True)

    names = ["conv_id", "depth", "node", "parent", "size", "ended"]
    kinds = [pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.bool_()]

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for the root and for each further turn; `ended` marks a conversation's last row."""
        held = None
        table = lambda rows: pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names=names)
        for batch in batches:
            out = []
            for conv, is_turn, digest, size in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "is_turn", "digest", "size"))):
                if held is None or conv != held[0]:
                    out += [(*held, True)] if held else []
                    held = (conv, 0, ROOT, None, 0)
                if is_turn:
                    out.append((*held, False))
                    held = (conv, held[1] + 1, hashlib.sha256(held[2] + bytes.fromhex(digest)).digest()[:16], held[2], size)
            yield table(out)
        if held:
            yield table([(*held, True)])

    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", F.asc_nulls_first("turn"), "role", "digest")
    paths = kept(ordered.select("conv_id", "is_turn", "digest", "size").mapInArrow(prefixes, "conv_id long, depth int, node binary, parent binary, size long, ended boolean"), "prefixes")
    nodes = kept(paths.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
                                           F.count("*").alias("n_convs"), F.every("ended").alias("leaf"), F.first("size").alias("size")), "prefix-nodes")

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _runs(batches, "conv_id", SHARD_ROWS):
            depth, owned, saved, leaf = (shard.column(c).to_numpy() for c in ("depth", "owned", "saved", "leaf"))
            digest, sums, children = subtree_sums(_digests(shard.column("node")), depth, owned > 0, np.column_stack((saved, leaf)))
            yield pa.RecordBatch.from_arrays([pa.array([d.tobytes() for d in digest], pa.binary()), *map(pa.array, (sums[:, 0], sums[:, 1], children))], names=["node", "saved", "leaves", "children"])

    # Conversations that own nothing, such as copies, stay out of the shards.
    owners = nodes.select("conv_id", "depth", F.lit(1).alias("owned"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved"), F.col("leaf").cast("long").alias("leaf"))
    shards = (paths.join(owners.select("conv_id").distinct(), "conv_id").join(owners, ["conv_id", "depth"], "left")
              .select("conv_id", "depth", "node", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("owned", "saved", "leaf")))
              .repartition("conv_id").sortWithinPartitions("conv_id", "depth"))
    totals = (shards.mapInArrow(accumulate, "node binary, saved long, leaves long, children long")
              .groupBy("node").agg(F.sum("saved").alias("saved_tokens"), F.sum("leaves").alias("n_leaves"), F.sum("children").alias("n_children")))
    parents = kept(nodes.where("parent is not null").select("node", F.col("parent").alias("up")).join(nodes.select(F.col("node").alias("up"), F.col("conv_id").alias("parent_conv_id")), "up").drop("up"), "prefix-parents")
    return (nodes.select("node", "conv_id", "depth", "n_convs").join(totals, "node").join(parents, "node", "left").join(_id_lists(paths.where("ended")), "node", "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
