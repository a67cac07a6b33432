"""Tell ordinary prose from junk by rules and by how far a document's make-up is from its language's.

Two histograms describe a document: the classes of its characters, and how often it has each of the most
common words of its language. The reference of a language is the mean over its documents, so that a few very long
ones don't set it. The Jensen-Shannon distance to the reference, from 0 to 1, tells shouting, symbol
noise, tables, word lists and texts of another language from prose, in any language and without lists of words.

All work is in built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlens.plans import workspace

SPACES = r"[\x20\x09-\x0D]"
PLAIN = r"[a-z\x20\x09-\x0D]+"
OTHER_CLASSES = (r"[^A-Z]+", r"[^0-9]+", r"[^\p{L}]+")  # what to drop of the rest so that one class is left
SYMBOLS = r"[^#*$%&|<>]+"
COMMON_WORDS = 40  # most frequent words of a language
MIN_WORDS = 50  # shorter texts fail, and are too short for a histogram
MAX_REPEATED = 0.5  # share of words in repeated runs of three
MIN_DOCUMENTS = 100  # a language of fewer documents has no reference
MAX_CLASS_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.4


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms of one length whose entries sum to 1."""
    half = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    terms = F.zip_with(p, q, lambda a, b: half(a, b) + half(b, a))
    return F.sqrt(F.abs(F.aggregate(terms, F.lit(0.0), lambda s, x: s + x)) / 2)


def _total(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0).cast("long"), lambda s, x: s + x)


def _with_repeats(table: DataFrame) -> DataFrame:
    """n_repeat_words instead of runs, the hashes of a text's runs of three words in order.

    Sorted by hash, equal runs lie side by side. Each step is a column of its own, so that it is computed once.
    """
    following = lambda x: F.slice(x, 2, F.greatest(F.size(x), F.lit(0)))
    some = F.size(F.array_distinct("runs")) < F.size("runs")
    ordered = table.withColumn("_o", F.when(some, F.sort_array(F.transform("runs", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))).drop("runs")
    same = ordered.withColumn("_same", F.zip_with("_o", following("_o"), lambda a, b: F.coalesce(a.h == b.h, F.lit(False))))
    either = F.zip_with("_same", F.concat(F.array(F.lit(False)), "_same"), lambda a, b: a | b)
    again = same.withColumn("_again", F.zip_with("_o", either, lambda x, y: F.when(y, x.i)))
    starts = again.withColumn("_starts", F.sort_array(F.filter("_again", lambda i: i.isNotNull())))
    covered = _total(F.zip_with("_starts", following("_starts"), lambda a, b: F.least(F.lit(3), b - a)))  # the last one has no next and covers three
    return starts.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0))).drop("_o", "_same", "_again", "_starts")


def _kept(df: DataFrame, name: str) -> DataFrame:
    path = workspace.fresh(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _words(text: str) -> Column:
    return F.filter(F.split(text, SPACES + "+"), lambda w: w != "")


def common_words(documents: DataFrame) -> DataFrame:
    """lang and `common`, the hashes of its COMMON_WORDS most frequent words."""
    counts = documents.where("lang is not null").select("lang", F.explode(_words("text")).alias("w")).groupBy("lang", F.xxhash64("w").alias("w")).count()
    order = Window.partitionBy("lang").orderBy(F.desc("count"), "w")
    return counts.withColumn("n", F.row_number().over(order)).where(F.col("n") <= COMMON_WORDS).groupBy("lang").agg(F.sort_array(F.collect_list("w")).alias("common"))


def profiles(documents: DataFrame) -> DataFrame:
    """Counts of every document, and its histograms if it has at least MIN_WORDS words.

    Returns doc_id, lang, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, classes (shares of
    lower-case, upper-case, digits, other letters, the rest) and common (shares of the language's common
    words and of all others; null for a null language).
    """
    text = F.coalesce("text", F.lit(""))
    own = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"), text.alias("text"))
    own = own.join(_kept(common_words(own), "common-words"), "lang", "left")
    cut = own.select("doc_id", "lang", "common", _words("text").alias("words"), F.regexp_replace("text", PLAIN, "").alias("rest"),
                     F.filter(F.split("text", "\n"), lambda x: F.length(F.btrim(x, F.lit(" \t\n\x0b\f\r"))) > 0).alias("lines"))
    counted = cut.select("doc_id", "lang", "common", "rest", F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                         (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"))
    n = F.greatest(F.size("hashes") - 2, F.lit(0))
    pair = lambda a, b: F.xxhash64(a, b)
    runs = F.zip_with(F.zip_with(F.slice("hashes", 1, n), F.slice("hashes", 2, n), pair), F.slice("hashes", 3, n), pair)
    long = F.size("hashes") >= MIN_WORDS
    hashed = counted.select("*", runs.alias("runs"), F.when(long, F.filter("hashes", lambda h: F.array_contains("common", h))).alias("found"),
                            F.array(*(F.length(F.regexp_replace("rest", c, "")).cast("long") for c in OTHER_CLASSES)).alias("other"))
    hashed = _with_repeats(hashed)
    upper, digits, letters = (F.col("other")[k] for k in range(3))
    rest = F.length("rest").cast("long")
    classes = F.array(F.col("word_chars") - rest, upper, digits, letters - upper, rest - digits - letters)
    times = F.transform("common", lambda h: (F.size("found") - F.size(F.array_remove("found", h))).cast("long"))
    return hashed.select(
        "doc_id", "lang", F.size("hashes").cast("long").alias("n_words"), "word_chars", F.length(F.regexp_replace("rest", SYMBOLS, "")).cast("long").alias("n_symbols"),
        "n_dup_lines", "n_repeat_words", F.when(long, F.transform(classes, lambda c: c / F.col("word_chars"))).alias("classes"),
        F.when(long, F.transform(F.concat(times, F.array((F.size("hashes") - F.size("found")).cast("long"))), lambda c: c / F.size("hashes"))).alias("common"))


def references(profiles: DataFrame) -> DataFrame:
    """lang and its mean histograms, usual_classes and usual_common, for languages of at least MIN_DOCUMENTS documents."""
    mean = lambda name, n: F.filter(F.array(*(F.avg(F.get(name, F.lit(k))) for k in range(n))), lambda x: x.isNotNull())
    return (profiles.where("lang is not null and classes is not null").groupBy("lang")
            .agg(F.count("*").alias("n"), mean("classes", 2 + len(OTHER_CLASSES)).alias("usual_classes"), mean("common", COMMON_WORDS + 1).alias("usual_common"))
            .where(F.col("n") >= MIN_DOCUMENTS).drop("n"))


def judge(documents: DataFrame) -> DataFrame:
    """Counts and a verdict for every document.

    Returns doc_id, n_words, word_chars (characters in words), n_symbols, n_dup_lines (lines equal to an
    earlier one), n_repeat_words (words in runs of three that occur again), base_failed (fewer than MIN_WORDS
    words, or more than half of them repeated), kept, and the distances class_distance and word_distance.
    A text that passes is kept unless one of its distances exceeds its bound. Without a reference, as for a
    null or rare language, the distances are null and do not count. Null and empty texts have no words.
    Columns other than doc_id, lang and text are ignored; an empty table gives an empty result.
    """
    found = _kept(profiles(documents), "text-profiles")
    judged = found.join(_kept(references(found), "language-references"), "lang", "left").select(
        "*", ((F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))).alias("base_failed"),
        js_distance(F.col("classes"), F.col("usual_classes")).alias("class_distance"), js_distance(F.col("common"), F.col("usual_common")).alias("word_distance"))
    far = (F.col("class_distance") > MAX_CLASS_DISTANCE) | (F.col("word_distance") > MAX_WORD_DISTANCE)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & ~F.coalesce(far, F.lit(False))).alias("kept"), "class_distance", "word_distance")
