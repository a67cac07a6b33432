"""Saving and loading a delay model with its metadata.

A bundle is a directory holding the ``DelayModel`` and a one-row
metadata table (feature list, target, hold-out metrics, UTC training
time).  Each save goes to a fresh directory and is then published by a
pointer row, so a save replaces the earlier model whole and a reader never
sees half of one.
"""

from __future__ import annotations

import datetime as dt
import uuid

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlens import schemas as S
from flightlens.operators.model import DelayModel

METADATA = T.StructType([
    T.StructField("features", T.ArrayType(T.StringType())),
    T.StructField("target", T.StringType()),
    T.StructField("mae", T.DoubleType()),
    T.StructField("rmse", T.DoubleType()),
    T.StructField("r2", T.DoubleType()),
    T.StructField("trained_at_utc", T.TimestampType()),
])
_POINTER = T.StructType([T.StructField("version", T.StringType()), T.StructField("path", T.StringType())])


def _one_row(spark: SparkSession, schema: T.StructType, *values) -> DataFrame:
    """A table of one row, made without starting Python workers for it."""
    return spark.createDataFrame(pa.Table.from_pylist([dict(zip(schema.fieldNames(), values))]), schema).coalesce(1)


def save_model(spark: SparkSession, model: DelayModel, path: str, metrics: dict | None = None,
               trained_at: dt.datetime | None = None, features: list[str] | None = None) -> str:
    """Store the pipeline and its metadata under ``path``; returns the bundle directory."""
    metrics = metrics or {}
    trained_at = trained_at or dt.datetime.now(dt.timezone.utc)
    version = trained_at.strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
    bundle = f"{path.rstrip('/')}/bundle-{version}"
    model.save(f"{bundle}/model")
    _one_row(spark, METADATA, list(features or S.FEATURES), S.TARGET, metrics.get("mae"), metrics.get("rmse"), metrics.get("r2"),
             trained_at).write.parquet(f"{bundle}/metadata")
    _one_row(spark, _POINTER, version, bundle).write.json(f"{path.rstrip('/')}/_published/{version}")
    return bundle


def latest_bundle(spark: SparkSession, path: str) -> str | None:
    """The folder of the model last published under ``path``, or None."""
    try:
        ptr = spark.read.schema(_POINTER).json(f"{path.rstrip('/')}/_published/*")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    row = ptr.agg(F.max_by("path", "version").alias("path")).first()
    return row.path if row else None


def load_model(spark: SparkSession, path: str) -> tuple[DelayModel, DataFrame] | None:
    """The published model and its one-row metadata, or None when nothing was saved.

    A bare ``DelayModel`` directory (no bundle) loads with the default
    feature list, target ``dep_delay`` and NULL metrics.
    """
    bundle = latest_bundle(spark, path)
    if bundle is not None:
        model = DelayModel.load(spark, f"{bundle}/model")
        meta = spark.read.schema(METADATA).parquet(f"{bundle}/metadata")
        return model, meta
    try:
        spark.read.text(f"{path.rstrip('/')}/encoder/metadata")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    model = DelayModel.load(spark, path.rstrip('/'))
    meta = spark.createDataFrame([(list(S.FEATURES), S.TARGET, None, None, None, None)], METADATA)
    return model, meta
