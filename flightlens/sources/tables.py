"""Read landed Parquet tables under their fixed schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def landed_glob(folder: str, name: str) -> str:
    """A glob naming exactly one landed table file, for file stream sources.

    The stream source treats a plain path as its partition base, which must
    be a directory; a glob lets the folder be the base instead.
    """
    return f"{folder.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landed table, projected and cast to its fixed schema."""
    schema = schemas.ALL_TABLES[name]
    df = spark.read.parquet(table_path(folder, name))
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_tables(spark: SparkSession, folder: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, folder, n) for n in names}


def empty(spark: SparkSession, name: str) -> DataFrame:
    """An empty DataFrame with a table's fixed schema."""
    return spark.createDataFrame([], schemas.ALL_TABLES[name])
