"""Raw documents exported from a document database as text, one document in extended JSON per line.

Such a document holds its identifier in `_id` and its lineage in `_metadata`; dates are written as
`{"$date": "2026-01-05T10:00:00Z"}` or as `{"$date": {"$numberLong": "1767607200000"}}`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens import schemas as S
from flightlens.functions import variants as V

BROKEN = "line is not a JSON object"


def _date(value: Column) -> Column:
    """The timestamp of an extended JSON date; null if it is something else."""
    text = F.try_variant_get(value, "$['$date']", "string").try_cast("timestamp")
    millis = F.coalesce(F.try_variant_get(value, "$['$date']['$numberLong']", "bigint"), F.try_variant_get(value, "$['$date']", "bigint"))
    return F.when(V.is_string(F.try_variant_get(value, "$['$date']", "variant")), text).otherwise(F.timestamp_millis(millis))


def read_export(spark: SparkSession, path: str, table: str) -> tuple[DataFrame, DataFrame]:
    """The documents of one exported collection as rows of a raw table, and its broken lines as quarantine rows.

    Every whole line gives a row, repeats included. Empty lines are passed over. Key fields are null unless they
    hold text, and so is `meta` where a document has no lineage.
    """
    schema = S.RAW_TABLES[table]
    lines = spark.read.option("lineSep", "\n").text(path).where(F.trim("value", F.lit(" \t\r")) != "")
    read = lines.select("value", V.parse_strict("value").alias("doc"))
    whole = V.is_object("doc")
    lineage = V.field("doc", "_metadata")
    part = lambda name: V.string_or_null(V.field(lineage, name)).alias(name)
    meta = F.when(V.is_object(lineage), F.struct(part("airport"), _date(V.field(lineage, "collected_at")).alias("collected_at"), part("source")))
    fields = F.map_filter(F.try_variant_get("doc", "$", "map<string,variant>"), lambda name, _: ~name.isin("_id", "_metadata"))
    keys = [f.name for f in schema if f.name not in ("payload", "meta")]
    documents = read.where(whole).select(*(V.string_or_null(V.field("doc", k)).alias(k) for k in keys), F.to_json(fields).alias("payload"), meta.alias("meta"))
    missing = lambda name: F.lit(None).cast("string").alias(name)
    broken = read.where(~F.coalesce(whole, F.lit(False))).select(
        missing("flight_iata"), missing("dep_time_utc"), F.lit(table).alias("source"), missing("code"), F.lit(BROKEN).alias("reason"), F.col("value").alias("payload"))
    return documents, broken
