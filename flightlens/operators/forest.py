"""A regression forest over one-hot codes and numbers, grown and applied in Spark tasks.

A one-hot encoded row has one non-zero slot per code, so it is handled as the
index of that slot: sums per node and code then give every split on a slot at
once, and the cost of a level follows the rows, not the number of codes.
Each task grows a few trees on bootstrap samples of the training rows.  The
trees stay a distributed table, a row per tree, and are applied by bringing
blocks of rows together with slices of the forest.

Labels are whole numbers, so sums are exact and a forest does not depend on
the order or the partitioning of its rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Per node of a tree: the feature it splits on (-1 for a leaf), the code or the highest number that goes left (a
# leaf's prediction), and its left child, which the right one follows.  Then the slots split on, and by how much
# their splits reduced the squared error.
TREE = ("tree int, feature array<tinyint>, value array<double>, left array<int>, "
        "slot_feature array<int>, slot_code array<int>, reduction array<double>")
# Trees grown, and trees applied, together in a task: more share one copy of the rows.
TREES_PER_SLICE = 5
TREES_APPLIED = 15
# Rows brought together with a slice of the forest at once.
ROWS_PER_BLOCK = 500_000
# Predictions are multiples of 1 / PRECISION, so that their sum over the trees is exact in any order.
PRECISION = 1 << 16


def _sums(x: np.ndarray, span: int, node: np.ndarray, m: int, count: np.ndarray, total: np.ndarray) -> tuple:
    """Rows and labels summed per node and value of one feature: ascending keys ``node * span + value``, and both sums."""
    key = node * span + x
    if m * span <= 4 * len(key):
        n = np.bincount(key, count, m * span)
        found = np.flatnonzero(n)
        return found, n[found], np.bincount(key, total, m * span)[found]
    order = np.argsort(key)
    key = key[order]
    first = np.flatnonzero(np.diff(key, prepend=-1))
    return (key[first], *(np.add.reduceat(v[order], first) if len(first) else v for v in (count, total)))


def _without(sums: tuple, span: int, part: tuple, is_small: np.ndarray) -> tuple:
    """The sums of both children of every node, from the node's and from those of its smaller child, ``part``."""
    key, n, s = sums
    key = (2 * (key // span) + is_small[0::2][key // span]) * span + key % span  # as if all rows were in the larger child
    at = np.searchsorted(key, (part[0] // span ^ 1) * span + part[0] % span)
    n[at] -= part[1]
    s[at] -= part[2]
    rest = n > 0
    merged = [np.concatenate((a[rest], b)) for a, b in zip((key, n, s), part)]
    order = np.argsort(merged[0], kind="stable")
    return tuple(v[order] for v in merged)


def _best_splits(sums: tuple, low: int, span: int, codes: int, n: np.ndarray, s: np.ndarray, min_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """The best split of each node on one feature: its score (-inf without any) and its value.

    ``codes`` is the number of codes of a feature that splits into one code and the rest, 0 for a number.
    """
    key, left_n, left_s = sums
    of, value = key // span, key % span + low
    if not codes:
        left_n = np.cumsum(left_n) - (np.cumsum(n) - n)[of]
        left_s = np.cumsum(left_s) - (np.cumsum(s) - s)[of]
    right_n, right_s = n[of] - left_n, s[of] - left_s
    allowed = (left_n >= min_rows) & (right_n >= min_rows) & ((value < codes) | (codes == 0))
    score = np.where(allowed, left_s ** 2 / left_n + right_s ** 2 / np.maximum(right_n, 1), -np.inf)
    best = np.maximum.reduceat(score, np.flatnonzero(np.diff(of, prepend=-1)))
    at = np.flatnonzero(score == best[of])[::-1]
    chosen = np.empty(len(n), dtype=np.int64)
    chosen[of[at]] = value[at]  # the lowest of equally good values is assigned last
    return best, chosen


def _within(nodes: np.ndarray, m: int, rows: np.ndarray, node: np.ndarray, sums: list[tuple], spans: list[int]) -> tuple:
    """The rows and sums that lie in some of m nodes, with the position of each one's node among these."""
    if len(nodes) == m:
        return rows, node, sums
    place = np.full(m, -1)
    place[nodes] = np.arange(len(nodes))
    own = place[node]
    kept = own >= 0
    fewer = []
    for (key, n, s), span in zip(sums, spans):
        of = place[key // span]
        in_some = of >= 0
        fewer.append(((of * span + key % span)[in_some], n[in_some], s[in_some]))
    return rows[kept], own[kept], fewer


def grow_tree(x: np.ndarray, label: np.ndarray, count: np.ndarray, codes: np.ndarray, max_depth: int, min_rows: int) -> tuple:
    """One tree, level by level: each node takes the split that reduces the squared error most.

    ``x`` has a line per feature, ``codes`` the number of codes of each, and ``count`` says how often each
    training row was drawn.  Returns the arrays of ``TREE``.

    Only the rows of the smaller child of each split are summed per value; what its parent has beyond
    them is the larger child's.  Whole numbers make that exact.
    """
    drawn = np.flatnonzero(count)
    x, label, count = np.ascontiguousarray(x[:, drawn]), label[drawn], count[drawn]
    total, squares = count * label, count * label ** 2
    lows = [int(v.min()) for v in x]
    spans = [int(v.max()) - low + 1 for v, low in zip(x, lows)]
    rows, node, m, size = np.arange(len(drawn)), np.zeros(len(drawn), dtype=np.int64), 1, 0
    stats = np.array([[v.sum()] for v in (count, total, squares)])
    sums = [_sums(v - low, span, node, 1, count, total) for v, low, span in zip(x, lows, spans)]
    levels, splits = [], [(np.empty(0, np.int8), np.empty(0), np.empty(0))]
    for depth in range(max_depth + 1):
        n, s, q = stats
        feature, value, left = np.full(m, -1, np.int8), np.round(s / n * PRECISION) / PRECISION, np.full(m, -1, np.int32)
        levels.append((feature, value, left))
        size += m
        # Nodes with enough rows and more than one label can be split; the rows of the others are done.
        ids = np.flatnonzero((n >= 2 * min_rows) & (q * n > s ** 2))
        if depth == max_depth or not len(ids):
            break
        rows, node, sums = _within(ids, m, rows, node, sums, spans)
        n, s = n[ids], s[ids]
        found = [_best_splits(*of, k, n, s, min_rows) for *of, k in zip(sums, lows, spans, codes)]
        scores, values = (np.array(part) for part in zip(*found))
        best, whole = scores.argmax(axis=0), s ** 2 / n
        gain = scores.max(axis=0) - whole
        useful = np.flatnonzero(gain > 1e-12 * whole)
        if not len(useful):
            break
        rows, node, sums = _within(useful, len(ids), rows, node, sums, spans)
        ids, best, at = ids[useful], best[useful], values[best, np.arange(len(ids))][useful]
        feature[ids], value[ids], left[ids] = best, at, size + 2 * np.arange(len(ids))
        splits.append((best, at, gain[useful]))
        own = x.ravel()[best[node] * x.shape[1] + rows]
        goes_left = np.where((codes[best] > 0)[node], own == at[node], own <= at[node])
        node, m = 2 * node + ~goes_left, 2 * len(ids)
        sizes = np.bincount(node, minlength=m)
        is_small = np.empty(m, dtype=bool)
        is_small[0::2] = sizes[0::2] <= sizes[1::2]
        is_small[1::2] = ~is_small[0::2]
        few = np.flatnonzero(is_small[node])
        few, of = rows[few], node[few]
        parents, stats = stats[:, ids], np.array([np.bincount(of, v[few], m) for v in (count, total, squares)])
        stats[:, ~is_small] = parents - stats[:, is_small]
        sums = [_without(own, span, _sums(v[few] - low, span, of, m, count[few], total[few]), is_small)
                for own, v, low, span in zip(sums, x, lows, spans)]
    by, at, gain = (np.concatenate(part) for part in zip(*splits))
    slots, own = np.unique(np.stack((by, np.where(codes[by.astype(int)] > 0, at, -1))).astype(np.int32), axis=1, return_inverse=True)
    return *(np.concatenate(part) for part in zip(*levels)), slots[0], slots[1], np.bincount(own.ravel(), gain, slots.shape[1])


def _each(n: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))


def grow(rows: DataFrame, features: list[str], codes: list[int], label: str, key: str, num_trees: int, max_depth: int,
         min_rows: int, seed: int, share: float = 1.0) -> DataFrame:
    """A forest as a table with a row per tree, each grown on a bootstrap sample.

    ``features`` and ``label`` are whole numbers; ``codes`` holds the number of codes of each feature, 0 for a
    number.  A value from the number of codes on is none of them.  Each slice of the forest draws its samples from a
    ``share`` of the rows of its own, chosen by a hash of ``key``, which one task holds.
    """
    slices = -(-num_trees // TREES_PER_SLICE)
    columns, sizes = [*features, label], np.array(codes)

    def trees(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        data = part[columns].to_numpy(np.int64).T
        data = data[:, np.lexsort(data)]  # the same sample whatever order the rows arrive in
        x, y = data[:-1], data[-1].astype(float)
        grown = []
        for tree in range(key[0], num_trees, slices):
            drawn = np.random.default_rng([seed, tree]).integers(0, len(y), len(y))
            count = np.bincount(drawn, minlength=len(y)).astype(float)
            grown.append((tree, *grow_tree(x, y, count, sizes, max_depth, min_rows)))
        return pd.DataFrame(grown, columns=[c.split()[0] for c in TREE.split(", ")])

    spread = rows.select(key, *columns, _each(slices).alias("slice"))
    chosen = F.pmod(F.xxhash64(F.lit(seed), "slice", key), F.lit(1 << 30)) < int(share * (1 << 30))
    return spread.where(chosen).select("slice", *columns).repartition(slices, "slice").groupBy("slice").applyInPandas(trees, TREE)


def _leaves(x: np.ndarray, codes: np.ndarray, feature: np.ndarray, value: np.ndarray, left: np.ndarray) -> np.ndarray:
    """The prediction of one tree for each line of ``x``."""
    # A split on a code lets through that code alone, one on a number all up to it.
    least = np.where(codes[feature] > 0, value, -np.inf)
    found, own = np.empty(len(x)), np.ascontiguousarray(x).ravel()
    rows, node = np.arange(len(x)), np.zeros(len(x), np.int64)
    while len(rows):
        by = feature[node]
        done = by < 0
        if done.any():
            found[rows[done]] = value[node[done]]
            rows, node, by = rows[~done], node[~done], by[~done]
        v = own[rows * x.shape[1] + by]
        node = left[node] + ~((v <= value[node]) & (v >= least[node]))
    return found


def predict(trees: DataFrame, rows: DataFrame, features: list[str], codes: list[int], num_trees: int) -> DataFrame:
    """All columns of ``rows`` and the mean ``prediction`` of the trees, computed once per combination of ``features``."""
    slices, sizes = -(-num_trees // TREES_APPLIED), np.array(codes)
    names = [f"_own_{c}" for c in features]
    distinct = rows.select(*(F.col(c).cast("double").alias(n) for c, n in zip(features, names))).distinct()
    blocks = distinct.count() // ROWS_PER_BLOCK + 1

    def add_up(part: pd.DataFrame, own: pd.DataFrame) -> pd.DataFrame:
        x = part[names].to_numpy(float)  # a missing number is NaN and goes right
        leaves = (_leaves(x, sizes, *tree) for tree in zip(own["feature"], own["value"], own["left"]))
        return part[names].assign(prediction=sum(leaves, np.zeros(len(part))))

    left = distinct.withColumn("block", F.pmod(F.xxhash64(*names), F.lit(blocks)).cast("int")).withColumn("slice", _each(slices))
    right = trees.select((F.col("tree") % slices).alias("slice"), "feature", "value", "left", _each(blocks).alias("block"))
    sums = (left.groupBy("block", "slice").cogroup(right.groupBy("block", "slice"))
            .applyInPandas(add_up, ", ".join(f"{n} double" for n in [*names, "prediction"])))
    means = sums.groupBy(*names).agg((F.sum("prediction") / num_trees).alias("prediction"))
    same = [F.col(c).cast("double").eqNullSafe(F.col(n)) for c, n in zip(features, names)]
    return rows.join(means, same, "left").drop(*names)


def importance(trees: DataFrame) -> DataFrame:
    """Each slot's share of the reduction in squared error, averaged over the trees that split at all.

    Columns: feature (its position), code (null for a number) and importance; slots never split on are left out.
    """
    reduced = F.aggregate("reduction", F.lit(0.0), lambda a, b: a + b)
    # Repeated in an array, the sum is computed once a tree and not once a slot.
    slot = F.arrays_zip("slot_feature", "slot_code", "reduction", F.array_repeat(reduced, F.size("reduction")).alias("all"))
    slots = trees.where(reduced > 0).select(F.explode(slot).alias("s"))
    shares = slots.groupBy("s.slot_feature", "s.slot_code").agg(F.sum(F.col("s.reduction") / F.col("s.all")).alias("x"))
    total = shares.agg(F.sum("x").alias("total"))
    return shares.crossJoin(total).select(F.col("slot_feature").alias("feature"), F.when(F.col("slot_code") >= 0, F.col("slot_code")).alias("code"),
                                          (F.col("x") / F.col("total")).alias("importance"))
