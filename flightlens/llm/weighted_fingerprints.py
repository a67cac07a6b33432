"""Document fingerprints by consistent weighted sampling.

A document is a bag of five-word shingles weighted by how often they occur. For every sample each shingle
draws gamma and uniform variates from its own hash, which give it a hash value that falls as its weight
grows. The shingle with the least value, together with its quantised weight, is the sample. Two documents
draw the same sample with a probability equal to their generalised Jaccard similarity (the sum of the
smaller weights over the sum of the larger ones).

The variates r and c (gamma) and b (uniform) are built from four exponential ones: with c = A + B, the
quotient A / c is uniform and independent of c, and so is b = E / r with r = E - ln(A / c). A shingle of
quantised weight t then has the value A exp(-r t), which for weight 1 is A alone: one hash for each
sample. All work is in built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlens.plans import workspace

WORDS = 5
SAMPLES = 64
_SPACES = r"[\x20\x09-\x0D]+"


def _uniform(h: Column, seed: int) -> Column:
    """A number strictly between 0 and 1 that depends on h and seed."""
    return (F.shiftrightunsigned(F.xxhash64(h, F.lit(seed)), 11).cast("double") + 0.5) / float(1 << 53)


def shingles(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """One row per distinct run of WORDS words (or per text, if it has fewer): keys, its hash `h` and its `weight`."""
    words = texts.select(*keys, F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), _SPACES), lambda w: w != "").alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(0), F.greatest(F.size("w") - WORDS, F.lit(0)))
    hashes = words.select(*keys, F.sort_array(F.transform(starts, lambda i: F.xxhash64(*(F.get("w", i + k) for k in range(WORDS))))).alias("s"))
    here, after, before = (F.get("s", F.col("i") + k) for k in (0, 1, -1))
    # Equal hashes stand side by side: the last of a run speaks for it.
    weight = F.when((F.col("i") == 0) | (here != before), 1).otherwise(F.col("i") + 2 - F.array_position("s", here))
    return (hashes.select(*keys, "s", F.explode(F.sequence(F.lit(0), F.size("s") - 1)).alias("i"))
            .where(after.isNull() | (here != after)).select(*keys, here.alias("h"), weight.cast("double").alias("weight")))


def _sample(k: int) -> Column:
    """Sample k of a group of shingles as one number: exp(-value) in the upper 48 bits, the sample in the lower 16.

    The greatest number has the least value. A uniform hash is exp(-A) as it stands.
    """
    x = F.xxhash64("h", F.lit(k))
    a = -F.log((F.shiftright(x, 16).cast("double") + (float(1 << 47) + 0.5)) / float(1 << 48))
    c = a - F.log(_uniform(F.col("h"), SAMPLES + 2 * k))
    e = -F.log(_uniform(F.col("h"), SAMPLES + 2 * k + 1))
    r = e - F.log(a / c)
    t = F.floor((F.log("weight") + e) / r)
    level = F.least(F.floor(F.exp(-a * F.exp(-r * t)) * float(1 << 48)), F.lit((1 << 48) - 1)) - F.lit(1 << 47)
    heavy = F.shiftleft(level, 16).bitwiseOR(F.xxhash64("h", t, F.lit(k)).bitwiseAND(F.lit(0xFFFF)))
    # At t = 0 a heavy shingle has the value and the sample that it has with weight 1.
    return F.max(F.when(F.col("weight") == 1, x).otherwise(F.when(t == 0, x).otherwise(heavy)))


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """A fingerprint of SAMPLES samples, four hex digits each, for every text that has words.

    Texts without words have no row here. Keys must be unique; other columns are ignored. Equal texts
    have equal fingerprints. With texts already partitioned by a key nothing is shuffled.
    """
    drawn = shingles(texts, keys, text).groupBy(*keys).agg(*(_sample(k).alias(f"s{k}") for k in range(SAMPLES)))
    digits = (F.lpad(F.lower(F.hex(F.col(f"s{k}").bitwiseAND(F.lit(0xFFFF)))), 4, "0") for k in range(SAMPLES))
    return drawn.select(*keys, F.concat(*digits).alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal samples in two fingerprints: an estimate of the generalised Jaccard similarity."""
    same = F.aggregate(F.sequence(F.lit(0), F.lit(SAMPLES - 1)), F.lit(0), lambda n, i: n + (F.substr(a, i * 4 + 1, F.lit(4)) == F.substr(b, i * 4 + 1, F.lit(4))).cast("int"))
    return same / F.lit(float(SAMPLES))


def successors(documents: DataFrame) -> DataFrame:
    """Each doc_id with the next smaller one as next_id; the smallest is followed by the largest.

    Ids are sorted in ranges; only one row per range is ordered in one place.
    """
    path = workspace.fresh(documents.sparkSession, "ordered-ids")
    documents.select("doc_id").repartitionByRange("doc_id").withColumn("part", F.spark_partition_id()).write.parquet(path)
    ids = documents.sparkSession.read.parquet(path)
    parts = ids.groupBy("part").agg(F.max("doc_id").alias("top"))
    before = Window.orderBy("part")
    entry = parts.select("part", F.coalesce(F.lag("top").over(before), F.max("top").over(Window.partitionBy())).alias("entry"))
    inside = F.lead("doc_id").over(Window.partitionBy("part").orderBy(F.desc("doc_id")))
    return ids.withColumn("inside", inside).join(entry, "part").select("doc_id", F.coalesce("inside", "entry").alias("next_id"))


def compare_edited(documents: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited version, and compare both and the next document's.

    The edited text has its last third replaced by the start of the next text in descending
    doc_id. Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and
    near_next. Null counts as empty text; texts without words have the fingerprint "" and are like
    each other and nothing else. Doc_ids are unique and not null; other columns are ignored.
    """
    own = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    order = successors(documents)
    third = F.floor(F.length("text") / 3).cast("int")
    sized = own.join(order, "doc_id")
    wanted = sized.select(F.col("next_id"), F.col("doc_id").alias("for"), third.alias("take"))
    heads = own.join(wanted, own.doc_id == wanted.next_id).select(F.col("for").alias("doc_id"), F.expr("left(text, take)").alias("head"))
    both = sized.join(heads, "doc_id").select("doc_id", "next_id", F.length("text").cast("long").alias("n_chars"), "text",
                                              F.concat(F.expr("left(text, length(text) - cast(floor(length(text) / 3) as int))"), "head").alias("edited"))
    versions = both.select("doc_id", "next_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("sha"),
                           F.posexplode(F.array("text", "edited")).alias("version", "text"))
    prints = fingerprints(versions, ["doc_id", "version"])
    path = workspace.fresh(documents.sparkSession, "fingerprints")
    one = lambda v: F.coalesce(F.max(F.when(F.col("version") == v, F.col("fingerprint"))), F.lit("")).alias(("fingerprint", "edited_fingerprint")[v])
    facts = versions.where("version = 0").select("doc_id", "next_id", "n_chars", F.col("sha").alias("edited_sha256"))
    facts.join(prints.groupBy("doc_id").agg(one(0), one(1)), "doc_id", "left").write.parquet(path)
    done = documents.sparkSession.read.parquet(path).fillna("", ["fingerprint", "edited_fingerprint"])
    following = done.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next_fingerprint"))
    return done.join(following, "next_id").select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))
