"""Drop lines that recur across documents, such as notices, navigation and licence lines.

Lines are parsed as a log is: a tree of fixed depth sorts them by their number of words and their first
words, with words that hold digits taken as variable. The lines of one leaf fall into templates: those that
agree in all words, and those that agree in all but one word at the same place, which is then a variable
field. A leaf may have any number of templates, and a line can belong to several. A template with a
variable field needs other words beyond the leading ones, so sentences that merely begin alike share none.

A template recurs if enough documents have it, wherever it stands in them. Copies of a document, edited ones
too, count as one, so the lines of a document that was copied many times stay.

All work is in built-in column functions.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.documents import with_texts
from flightlens.plans import workspace

LEADING = 3  # words that make up the levels of the tree below the number of words
AGREEING = 2  # further words that lines with a variable field have in common, at least
MIN_DOCUMENTS = 10  # documents from which on a template recurs, copies counted once,
MIN_SHARE = 0.0002  # or this share of all documents, if that is more
PIECE = 8  # words that are looked up together in other documents
COPIED = 0.8  # share of a document's words that others have too, from which on it is a copy


def _lines(documents: DataFrame) -> DataFrame:
    """doc_id, place, leaf, literal template and the hashes of all words of every line that has words.

    A word's hash includes its place and has 32 bits, since hashes of all words are written. A line is the exclusive
    or of what its words' hashes spread to: taking one word out again is a single step, however long the line is.
    """
    line = F.btrim(F.col("line"), F.lit(" \t\n\x0b\f\r"))
    cut = documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("place", "line")).select("doc_id", "place", line.alias("line")).where("line != ''")
    masked = F.when(F.col("line").rlike("[0-9]"), F.regexp_replace("line", r"(?<!\S)[^\s0-9]*+[0-9]\S*+", "<*>")).otherwise(F.col("line"))
    # A plain split at single spaces takes far less time than one by a pattern, which few lines need.
    uneven = reduce(lambda a, b: a | b, [F.contains("line", F.lit(x)) for x in ("  ", "\t", "\x0b", "\f", "\r")])
    parts = F.when(uneven, F.split(masked, r"\s+")).otherwise(F.split(masked, " "))
    hashed = cut.select("doc_id", "place", F.transform(parts, lambda w, i: F.hash(w, i)).alias("words"))
    whole = hashed.withColumn("whole", F.aggregate("words", F.lit(0).cast("long"), lambda x, y: x.bitwiseXOR(F.xxhash64(y))))
    return whole.select("doc_id", "place", "words", "whole", F.xxhash64(F.size("words"), F.slice("words", 1, LEADING)).alias("leaf"), F.xxhash64(F.size("words"), "whole").alias("template"))


def copies(documents: DataFrame) -> DataFrame:
    """doc_id and group of every document that has hardly any text of its own.

    The group is the least hash among the lines that other documents have too. Edited lines are not among
    them, so copies with different edits still agree on it, up to a few groups.
    """
    lines = documents.select("doc_id", F.explode(F.split("text", "\n")).alias("line")).select("doc_id", F.trim("line").alias("line")).where("line != ''")
    words = F.split("line", " ")
    cut = lines.select("doc_id", words.alias("w")).select("doc_id", "w", F.explode(F.sequence(F.lit(1), F.size("w"), F.lit(PIECE))).alias("i"))
    piece = F.slice("w", F.col("i"), F.lit(PIECE))
    ends = [F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last")]
    own = (cut.select("doc_id", F.xxhash64(piece).alias("piece"), F.size(piece).alias("n")).groupBy("piece").agg(*ends, F.sum("n").alias("n"))
           .where("doc_id = last").groupBy("doc_id").agg(F.sum("n").alias("own")))
    count = lambda x: F.when(x == "", 0).otherwise(F.octet_length(x) - F.octet_length(F.replace(x, F.lit(" "), F.lit(""))) + 1)
    total = documents.select("doc_id", F.aggregate(F.transform(F.split("text", "\n"), F.trim), F.lit(0), lambda n, x: n + count(x)).alias("total")).where("total > 0")
    copied = _kept(total.join(own, "doc_id", "left").where(F.coalesce("own", F.lit(0)) <= (1 - COPIED) * F.col("total")).select("doc_id"), "copied-documents")
    theirs = _kept(lines.join(copied, "doc_id").select("doc_id", F.xxhash64("line").alias("line")), "copied-lines")
    shared = theirs.groupBy("line").agg(*ends).where("doc_id < last").select("line")
    return theirs.join(_kept(shared, "shared-lines"), "line").groupBy("doc_id").agg(F.min("line").alias("group"))


def _kept(df: DataFrame, name: str) -> DataFrame:
    """A written copy. Joined with one, lines are dealt out for that join alone, so a leaf with very many can be split."""
    path = workspace.fresh(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _recurring(held: DataFrame, key: str, least: int) -> DataFrame:
    """The values of `key` that at least so many holders have."""
    return held.select(key, "holder").distinct().groupBy(key).count().where(F.col("count") >= least).select(key)


def recurring_lines(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, min_share: float = MIN_SHARE) -> DataFrame:
    """doc_id and place (from 0) of every line whose template recurs.

    That takes `min_documents` documents, or the share `min_share` of all if that is more.
    """
    least = max(min_documents, math.ceil(min_share * documents.count()))
    group = _kept(copies(documents), "copies")
    lines = _kept(_lines(documents), "hashed-lines")  # texts are parsed once

    def held(rows: DataFrame) -> DataFrame:
        return rows.join(group, "doc_id", "left").withColumn("holder", F.coalesce("group", F.xxhash64("doc_id"))).drop("group")

    named = held(lines.select("doc_id", "place", "leaf", "template"))
    literal = _kept(_recurring(named, "template", least), "recurring-lines")
    # A variable field can only recur where the leaf does.
    busy = _kept(_recurring(named, "leaf", least), "busy-leaves")
    open_ = lines.where(F.size("words") > LEADING + AGREEING).join(busy, "leaf").join(literal, "template", "left_anti")
    fields = F.transform(F.slice("words", LEADING + 1, F.size("words")), lambda w, i: F.xxhash64(F.size("words"), i, F.col("whole").bitwiseXOR(F.xxhash64(w))))
    variable = _kept(held(open_.select("doc_id", "place", F.explode(fields).alias("template"))), "variable-lines")
    found = variable.join(_kept(_recurring(variable, "template", least), "recurring-fields"), "template")
    return named.join(literal, "template").select("doc_id", "place").union(found.select("doc_id", "place")).distinct()


def drop_recurring(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, min_share: float = MIN_SHARE) -> DataFrame:
    """The documents, all columns kept, without their recurring lines.

    A text that loses lines gets a new n_chars, if there is such a column; one that consists of such
    lines only becomes empty. Null texts stay null, lines without words stay, and rows are neither added nor
    dropped. An empty table gives an empty result. Doc_ids are unique and not null.
    """
    gone = recurring_lines(documents, min_documents, min_share).groupBy("doc_id").agg(F.collect_set("place").alias("_gone"))
    # A numbered line is kept unless its number is listed.
    kept = lambda text: F.array_join(F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains("_gone", i)), "\n")
    return with_texts(documents, gone, lambda text: F.when(F.col("_gone").isNull(), text).otherwise(kept(text)))
