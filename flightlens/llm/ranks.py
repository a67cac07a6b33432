"""Numbering the rows of a table within their groups, without holding a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlens.plans import workspace


def numbered(table: DataFrame, group: str | None, *order: str) -> DataFrame:
    """The table and `place`, each row's number (from 0) within its group in ascending order, nulls first.

    Rows are sorted over ranges of (group, order), so a group of any size is dealt to many tasks. What a
    task holds of a group starts after what earlier tasks hold of it; only those counts are summed up. The
    order should be total: rows equal in it are numbered in any order. Group values are not null.
    """
    spark = table.sparkSession
    keys = [F.col(c) for c in ([group] if group else []) + list(order)]
    path = workspace.fresh(spark, "sorted-rows")
    (table.repartitionByRange(*keys).sortWithinPartitions(*keys)
     .withColumn("_part", F.spark_partition_id()).withColumn("_nr", F.monotonically_increasing_id()).write.parquet(path))
    rows = spark.read.parquet(path)
    by = [group] if group else []
    earlier = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    (rows.groupBy(*by, "_part").agg(F.count("*").alias("_n"), F.min("_nr").alias("_first"))
            .select(*by, "_part", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
     .write.parquet(path + "-runs"))
    return rows.join(spark.read.parquet(path + "-runs"), [*by, "_part"]).withColumn("place", F.col("_nr") - F.col("_first") + F.col("_before")).select(*table.columns, "place")
