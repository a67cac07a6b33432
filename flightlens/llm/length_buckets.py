"""Pack documents into batches of similar length, with as little padding as possible.

Distinct lengths are few at any number of documents. Dynamic programming over them finds the bucket
boundaries that waste the fewest tokens on padding. Within a bucket, batches hold as many
documents as the token budget allows once all are padded to the bucket's boundary.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKETS = 16
TOKEN_BUDGET = 65_536
SHARE_ROWS = 50_000  # documents of a bucket that are numbered together


def boundaries(lengths: Sequence[int], counts: Sequence[int], buckets: int = BUCKETS) -> list[int]:
    """Upper bounds of at most `buckets` buckets that minimise total padding; `lengths` is sorted and positive.

    Takes time in proportion to the number of lengths times the number of buckets.
    """
    lengths = [int(x) for x in lengths]
    n = len(lengths)
    if n <= buckets:
        return lengths
    before = [0, *accumulate(int(x) for x in counts)]
    # With one bucket, all are padded to the longest.
    best = [0, *(a * m for a, m in zip(lengths, before[1:]))]
    cuts = [[0] * (n + 1)]
    for _ in range(buckets - 1):
        # If the last bucket starts after the first i lengths, the first j take best[i] + length * (before[j] - before[i])
        # tokens: a line in `length` for each i. As lengths grow and slopes fall, the lowest line only moves forward.
        new, last, hull, at = [0] * (n + 1), [0] * (n + 1), [], 0
        for j in range(1, n + 1):
            i = j - 1
            while len(hull) > at + 1:
                p, q = hull[-2:]
                if (best[i] - best[p]) * (before[q] - before[p]) > (best[q] - best[p]) * (before[i] - before[p]):
                    break
                hull.pop()
            hull.append(i)
            x = lengths[j - 1]
            while at + 1 < len(hull) and best[hull[at + 1]] - x * before[hull[at + 1]] <= best[hull[at]] - x * before[hull[at]]:
                at += 1
            last[j] = hull[at]
            new[j] = best[hull[at]] + x * (before[j] - before[hull[at]])
        best = new
        cuts.append(last)
    out, j = [], n
    for last in reversed(cuts):
        if j:
            out.append(lengths[j - 1])
            j = last[j]
    return out[::-1]


def pack(documents: DataFrame, buckets: int = BUCKETS, token_budget: int = TOKEN_BUDGET) -> DataFrame:
    """One row per document: doc_id, n_tokens (words), bucket_tokens, batch_id and place in the batch.

    A batch pads each of its documents to bucket_tokens; together they stay within the budget, unless
    a single document exceeds it, which then has a batch of its own. Null and empty texts have no
    tokens and lie in a bucket of length 0, any number to a batch up to the budget. Nothing is cut off.
    Other columns are ignored.
    """
    words = F.size(F.split(F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x09-\x0D]", " ")), " +"))
    sized = documents.select("doc_id", F.when(F.coalesce("text", F.lit("")).rlike(r"[^\x20\x09-\x0D]"), words).otherwise(0).cast("long").alias("n_tokens"))
    histogram = sorted((r.n_tokens, r.n) for r in sized.groupBy("n_tokens").agg(F.count("*").alias("n")).collect())
    full = [(a, n) for a, n in histogram if a]
    bounds = [0, *boundaries([a for a, _ in full], [n for _, n in full], buckets)] if full else [0]
    count = {b: sum(n for a, n in histogram if low < a <= b) for low, b in zip([-1, *bounds], bounds)}
    per_batch = {b: max(1, token_budget // max(b, 1)) for b in bounds}
    shares = {b: max(1, -(-count[b] // SHARE_ROWS)) for b in bounds}
    table = lambda d: F.element_at(F.create_map(*(F.lit(x).cast("long") for kv in d.items() for x in kv)), F.col("bucket_tokens"))
    bucket = F.get(F.filter(F.array(*(F.lit(b).cast("long") for b in bounds)), lambda b: b >= F.col("n_tokens")), F.lit(0))
    dealt = sized.withColumn("bucket_tokens", bucket).withColumn("share", F.pmod(F.xxhash64("doc_id"), table(shares)))
    number = F.row_number().over(Window.partitionBy("bucket_tokens", "share").orderBy("doc_id")) - 1
    return (dealt.withColumn("number", number).withColumn("size", table(per_batch))
            .select("doc_id", "n_tokens", "bucket_tokens",
                    F.concat_ws("-", "bucket_tokens", "share", F.floor(F.col("number") / F.col("size")).cast("string")).alias("batch_id"),
                    (F.col("number") % F.col("size")).cast("int").alias("place")))
