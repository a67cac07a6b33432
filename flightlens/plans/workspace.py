"""Where jobs put what they write when the caller names no location.

The root is the shared folder the cluster names in ``spark.checkpoint.dir``,
or the warehouse where that is unset; every run takes a fresh sub-folder, so runs never write over each other.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark import StorageLevel

from flightlens.session import checkpoint_dir


def root(spark: SparkSession) -> str:
    return checkpoint_dir(spark).rstrip("/") + "/flightlens"


def fresh(spark: SparkSession, name: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{root(spark)}/{name}-{stamp}-{uuid.uuid4().hex[:8]}"


def materialize(df: DataFrame) -> DataFrame:
    """Keep an intermediate that several steps read; lost blocks are recomputed from lineage."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)
