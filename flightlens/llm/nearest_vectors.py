"""Exact top-k search by inner product: a Voronoi join of queries and vectors.

Lifted by one coordinate, vectors all get the same length, and the largest inner product is the
smallest distance. Queries and vectors are grouped by their nearest pivot. From each group's radii
follows how far any of its queries may have to look, and only the vectors within that reach are copied
to it. Each group is solved in blocks of bounded size, whose best rows are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


PIVOTS = 24
BLOCK_ROWS = 20_000
SLACK = 1e-6  # relative; covers rounding in the bounds, never in the scores


def whole_vectors(table: DataFrame, scale: int = 256, id_column: str = "vec_id", column: str = "embedding") -> DataFrame:
    """vec_id and floor(scale * x) of each component.

    Vectors that are null, have no components, or hold null or non-finite ones are left out.
    """
    x = F.col(column)
    sound = (F.size(x) > 0) & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return table.where(sound & F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("vec_id"), F.transform(x, lambda v: F.floor(v.cast("double") * scale)).alias("v"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, pivots: int = PIVOTS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The k vectors with the largest inner product for each query, its own row excepted.

    Both tables hold vec_id and v, integer components of one common length. Ties go to the smaller
    vec_id. A query gets fewer rows if there are fewer vectors; empty tables give an empty result.
    Returns query_id, rank (from 1), vec_id, score. Vec_ids are unique in each table.
    """
    spark = vectors.sparkSession
    empty = "query_id long, rank int, vec_id long, score long"
    square = F.aggregate("v", F.lit(0).cast("long"), lambda a, b: a + b * b)
    longest = vectors.agg(F.max(square)).first()[0]
    centres = [r.v for r in vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).collect()]
    if not centres:
        return spark.createDataFrame([], empty)
    lift = lambda m: np.sqrt(np.maximum(0.0, longest - (m * m).sum(1)))
    p = np.array(centres, float)
    p = np.column_stack((p, lift(p)))

    def near(batches: Iterator[pa.RecordBatch], query: bool) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                m = _matrix(b.column("v")).astype(float)
                m = np.column_stack((m, np.zeros(len(m)) if query else lift(m)))
                d = np.sqrt(np.maximum(0, (m * m).sum(1)[:, None] + (p * p).sum(1) - 2 * m @ p.T))
                cell = d.argmin(1)
                yield pa.RecordBatch.from_arrays([*b.columns, pa.array(cell), pa.array(d[np.arange(len(d)), cell]), pa.array(list(d) if not query else [None] * len(d), pa.list_(pa.float64()))], names=["vec_id", "v", "cell", "away", "all"])

    schema = "vec_id long, v array<long>, cell long, away double, `all` array<double>"
    data = vectors.select("vec_id", "v").mapInArrow(lambda b: near(b, False), schema)
    asked = queries.select("vec_id", "v").mapInArrow(lambda b: near(b, True), schema).drop("all")

    # One row per pivot from each side: radii, and the k + 1 vectors nearest to the pivot (a query may be among them).
    first = Window.partitionBy("cell", "salt").orderBy("away")
    nearest = (data.select("cell", "away", F.pmod(F.hash("vec_id"), F.lit(32)).alias("salt"))
               .withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1).groupBy("cell").agg(F.sort_array(F.collect_list("away")).alias("near")))
    near_of = {r.cell: np.array(r.near[: k + 1]) for r in nearest.collect()}
    reach_of = {r.cell: r.far for r in asked.groupBy("cell").agg(F.max("away").alias("far")).collect()}
    between = np.sqrt(np.maximum(0, ((p[:, None] - p[None]) ** 2).sum(2)))
    limit = {}
    for i, far in reach_of.items():
        bound = np.sort(np.concatenate([far + between[i, j] + d for j, d in near_of.items()]))
        limit[i] = far + (bound[k] if len(bound) > k else np.inf)  # no query of group i needs a vector farther than this from its pivot
    if not limit:
        return spark.createDataFrame([], empty)

    def copy(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = np.array(list(limit))
        reach = np.array([limit[g] for g in groups]) * (1 + SLACK) + SLACK
        for b in batches:
            if b.num_rows:
                row, g = np.nonzero(_matrix(b.column("all"))[:, groups] <= reach)
                yield pa.RecordBatch.from_arrays([pa.array(groups[g]), *(b.column(c).take(pa.array(row)) for c in ("vec_id", "v"))], names=["cell", "vec_id", "v"])

    copies = data.mapInArrow(copy, "cell long, vec_id long, v array<long>")
    counts = copies.groupBy("cell").count().withColumn("blocks", F.ceil(F.col("count") / block_rows).cast("long")).drop("count")
    sized = spark.createDataFrame(counts.collect(), "cell long, blocks long")  # a row per pivot at most
    asked_in = asked.groupBy("cell").count().collect()
    parts = spark.createDataFrame([(r.cell, -(-r["count"] // block_rows)) for r in asked_in], "cell long, parts long")
    block = lambda n, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    near_side = (copies.join(F.broadcast(sized), "cell").join(F.broadcast(parts), "cell")
                 .select("cell", block("blocks", 1).alias("block"), every("parts").alias("part"), "vec_id", "v"))
    query_side = (asked.join(F.broadcast(sized), "cell").join(F.broadcast(parts), "cell")
                  .select("cell", block("parts", 2).alias("part"), every("blocks").alias("block"), "vec_id", "v"))

    def solve(q: pa.Table, d: pa.Table) -> pa.Table:
        out = []
        if q.num_rows and d.num_rows:
            d = d.sort_by("vec_id")
            ids, m = d.column("vec_id").to_numpy(), _matrix(d.column("v").combine_chunks()).astype(float)
            for at in range(0, q.num_rows, 256):
                part = q.slice(at, 256)
                own = part.column("vec_id").to_numpy()
                score = _matrix(part.column("v").combine_chunks()).astype(float) @ m.T  # whole numbers below 2**53: exact
                score[own[:, None] == ids] = -np.inf
                for i, s in enumerate(score):
                    cut = np.partition(s, len(s) - k)[len(s) - k] if len(s) > k else -np.inf
                    best = np.flatnonzero((s >= cut) & (s > -np.inf))
                    best = best[np.argsort(-s[best], kind="stable")][:k]
                    out.append(pd.DataFrame({"query_id": own[i], "vec_id": ids[best], "score": s[best].astype(np.int64)}))
        kinds = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])
        return pa.Table.from_pandas(pd.concat(out), kinds, preserve_index=False) if out else kinds.empty_table()

    keys = ["cell", "part", "block"]
    local = query_side.groupBy(*keys).cogroup(near_side.groupBy(*keys)).applyInArrow(solve, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return local.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
