"""A versioned Parquet table store with all-or-nothing publication.

Each write puts the tables of a commit into fresh directories, then
publishes one small manifest naming those directories.  Readers resolve a
table through the newest manifest, which lists all current tables, so they
see a whole old or a whole new version and never a mix, and a job that dies
half-way leaves only unreferenced directories.  A manifest may carry a tag,
such as `stream:7` for a stream's seventh batch, so a replayed batch can
tell it already committed; of tags alike up to the last colon the latest is kept.

Large tables are partitioned: raw feed documents by the departure day in
their key, or by flight where there is none; facts by departure date,
flights by a hash of their code, and the marks of counted responses by
ranges of their numbers.  A write may replace only some partitions
of such a table; the others carry over from the previous version, so a
batch of recent records rewrites recent days and not the whole history.  A full write replaces the table.  The store assumes one
writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flightlens import schemas

_MANIFEST = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("part", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("tag", T.StringType()),
])

NO_DAY = "none"
FLIGHT_BUCKETS = 32


def flight_bucket(flight_code: Column) -> Column:
    """Partition value of a flight, by a hash of its code; an empty code counts as none."""
    code = F.coalesce(flight_code, F.lit(""))
    return F.format_string("%02d", F.pmod(F.xxhash64(code), F.lit(FLIGHT_BUCKETS)))


def departure_day(dep_time_text: Column, flight_code: Column) -> Column:
    """Partition value of a raw feed document: the 'yyyy-MM-dd' its departure time starts with.

    A document without such a day goes by its flight code, as in 'none-07'.
    """
    return F.coalesce(F.when(dep_time_text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"), F.substring(dep_time_text, 1, 10)),
                      F.concat(F.lit(NO_DAY + "-"), flight_bucket(flight_code)))


def departure_date(dep_time: Column) -> Column:
    """Partition value of a fact: its UTC departure date."""
    return F.coalesce(F.date_format(dep_time, "yyyy-MM-dd"), F.lit(NO_DAY))


def number_block(word: Column) -> Column:
    """Partition value of the marks of seen response numbers: blocks of 2**18 words, some 17 million numbers."""
    return F.shiftright(word, 18).cast("string")


# Partition column and how to derive it, per partitioned table.
PARTITIONS = {
    "delays_raw": ("dep_day", lambda df: departure_day(F.col("dep_time_utc"), F.col("flight_iata"))),
    "flights_raw": ("dep_day", lambda df: departure_day(F.col("dep_time_utc"), F.col("flight_iata"))),
    "flights": ("bucket", lambda df: flight_bucket(F.col("flight_iata"))),
    "flight_delays": ("dep_date", lambda df: departure_date(F.col("dep_time_utc"))),
    "seen_responses": ("block", lambda df: number_block(F.col("word"))),
}


def _stream_of(tag: str) -> str:
    return tag.rpartition(":")[0] or tag


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._state: tuple[int, dict[str, dict[str, str]], dict[str, str]] | None = None

    # -- manifests -------------------------------------------------------
    def _latest(self) -> tuple[int, dict[str, dict[str, str]], dict[str, str]]:
        """Newest version, partition paths per table, and the latest tag per stream; read once, then kept by ``write``."""
        if self._state is None:
            self._state = self._read_state()
        return self._state

    def refresh(self) -> None:
        """Forget the cached manifest state, e.g. after another process wrote."""
        self._state = None

    def _read_state(self):
        try:
            newest = self.spark.read.format("binaryFile").load(f"{self.root}/_manifests/*").agg(F.max("path")).first()[0]
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            newest = None
        tables: dict[str, dict[str, str]] = {}
        tags, version = {}, 0
        for r in self.spark.read.schema(_MANIFEST).json(newest).collect() if newest else []:
            version = r.version
            if r.tag:
                tags[_stream_of(r.tag)] = r.tag
            if r.table_name:
                parts = tables.setdefault(r.table_name, {})
                if r.path:
                    parts[r.part] = r.path
        return version, tables, tags

    def has_tag(self, tag: str) -> bool:
        return self._latest()[2].get(_stream_of(tag)) == tag

    def tables(self) -> dict[str, dict[str, str]]:
        return self._latest()[1]

    def partitions(self, name: str) -> list[str]:
        return sorted(self.tables().get(name, {}))

    # -- reads -----------------------------------------------------------
    def read(self, name: str, schema: T.StructType | None = None,
             partitions: list[str] | None = None) -> DataFrame:
        """The published version of a table, or of some of its partitions.

        An absent table reads as empty with its fixed schema; tables outside
        the fixed set read with the schema they were written with.
        """
        schema = schema or schemas.STORED_TABLES.get(name)
        parts = self.tables().get(name)
        if parts is None and schema is None:
            raise KeyError(f"table {name!r} was never written and has no fixed schema")
        paths = [p for k, p in sorted((parts or {}).items()) if partitions is None or k in set(partitions)]
        if not paths:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        df = reader.parquet(*paths)
        if schema is None:
            return df
        return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])

    # -- writes ----------------------------------------------------------
    def write(self, tables: dict[str, DataFrame], tag: str | None = None,
              partial: set[str] | frozenset = frozenset(), added: set[str] | frozenset = frozenset()) -> int:
        """Write the tables to fresh directories and publish them together.

        Tables named in ``partial`` replace only the partitions present in
        the given rows; the rows of tables named in ``added`` join those
        already there (such tables are not partitioned); the others replace
        the whole table.
        """
        version, tabs, tags = self._latest()
        version += 1
        tabs = {name: dict(parts) for name, parts in tabs.items()}
        token = uuid.uuid4().hex[:12]
        for name, df in tables.items():
            schema = schemas.STORED_TABLES.get(name)
            path = f"{self.root}/{name}/v{version:08d}-{token}"
            out = df if schema is None else df.select(
                [(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                 for f in schema.fields])
            parts = tabs.setdefault(name, {})
            if name not in partial and name not in added:
                parts.clear()
            if name in PARTITIONS:
                col, derive = PARTITIONS[name]
                # Rebalance on the partition column so that each partition is
                # written by few tasks (adaptive execution splits a skewed one
                # and merges small ones), not by every task.
                (out.withColumn(col, derive(out)).hint("rebalance", col)
                 .write.mode("errorifexists").partitionBy(col).parquet(path))
                parts |= {value: f"{path}/{col}={value}" for value in self._written_partitions(path, col)}
            else:
                out.hint("rebalance").write.mode("errorifexists").parquet(path)
                parts[f"v{version:08d}" if name in added else ""] = path
        if tag:
            tags = tags | {_stream_of(tag): tag}
        # A table without rows still has a row here, so that it counts as written.
        rows = [(version, name, part, path, None) for name, parts in tabs.items() for part, path in (parts or {None: None}).items()]
        rows += [(version, None, None, None, t) for t in tags.values() or [None]]
        (self.spark.createDataFrame(rows, _MANIFEST).coalesce(1)
         .write.mode("errorifexists").json(f"{self.root}/_manifests/{version:012d}-{token}"))
        self._state = (version, tabs, tags)
        return version

    def _written_partitions(self, path: str, col: str) -> list[str]:
        """Partition values a write produced, from the file listing of its directory."""
        try:
            files = self.spark.read.parquet(path).inputFiles()
        except AnalysisException as e:
            if e.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return []  # no rows, so no files
        values = set()
        for f in files:
            for seg in f.split("/"):
                if seg.startswith(col + "="):
                    values.add(seg[len(col) + 1:])
        return sorted(values)
