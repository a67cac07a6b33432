"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.plans import workspace


def components(links: DataFrame) -> DataFrame:
    """node and component (the smallest node reachable) for every node of links (a, b).

    Each round points every node at the smallest label around it and then at that label's own label,
    so the number of rounds grows with the logarithm of a component's width. Rounds are written
    to the shared folder; nothing is collected. An empty table gives an empty result.
    """
    spark = links.sparkSession

    def kept(df: DataFrame) -> DataFrame:
        path = workspace.fresh(spark, "components")
        df.write.parquet(path)
        return spark.read.parquet(path)

    both = kept(links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    label = kept(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("component")))
    while True:
        around = both.join(label, both.b == label.node).groupBy("a").agg(F.min("component").alias("near"))
        # What a node learns is also handed to its present label, which joins whole stars at once.
        told = label.join(around, label.node == around.a).select("node", "component", F.least("component", "near").alias("low"))
        handed = told.select("node", "low").union(told.select(F.col("component").alias("node"), "low")).groupBy("node").agg(F.min("low").alias("low"))
        up = handed.select(F.col("node").alias("low"), F.col("low").alias("lower"))
        new = kept(handed.join(up, "low").join(label, "node").select("node", F.least("low", "lower").alias("component"), (F.least("low", "lower") < F.col("component")).alias("moved")))
        label = new.select("node", "component")
        if new.where("moved").isEmpty():
            return label
