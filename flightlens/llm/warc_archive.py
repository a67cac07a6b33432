"""Write web pages as WARC archives and read them back.

Equal payloads of some size are stored once; the other records revisit the stored one. A reader
cannot trust the text that opens a record, since payloads may quote it. So every place that looks like
a record is a candidate with the offset at which its successor must begin, and pointer jumping from the
start of the file keeps only the candidates that the chain of records reaches.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens.plans import workspace

MIN_SHARED_BYTES = 1000  # smaller payloads are always stored
RECORDS_PER_FILE = 2000  # keeps an archive small enough for one task to hold
OPENING = re.compile(rb"(?:\A|(?<=\r\n))WARC/1\.[01]\r\n")
FIELD = re.compile(rb"^([!-9;-~]+):[ \t]*(.*?)[ \t]*$", re.M)
BETWEEN = b"\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"  # the standard's name for such revisits


def write_archives(pages: DataFrame, folder: str, records_per_file: int = RECORDS_PER_FILE) -> None:
    """One record per row of pages (page_id, url, html) under `folder`, which must not exist yet.

    Of rows with equal payloads of at least MIN_SHARED_BYTES bytes, the one with the largest page_id
    is a response and the others revisit it. All records are dated at the time of writing. Null html counts as empty, a null url as an empty one.
    Page ids must be unique and not null. Other columns are ignored.
    """
    text = F.coalesce("html", F.lit(""))
    page = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), text.alias("payload"),
                        F.octet_length(text).cast("long").alias("size"), F.sha1(text.cast("binary")).alias("digest"))
    shared = page.where(F.col("size") >= MIN_SHARED_BYTES).select("page_id", "digest")
    stored = shared.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = workspace.fresh(pages.sparkSession, "revisits")
    shared.join(stored, "digest").where("page_id <> refers_to").select("page_id", "refers_to").write.parquet(revisits)
    # Read back as a table of known size, so that the planner can choose a broadcast join if it is small.
    record = page.join(pages.sparkSession.read.parquet(revisits), "page_id", "left")
    seen = F.col("refers_to").isNotNull()
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))
    now = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())
    record.select(F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(seen, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.format_string("<urn:page:%d>", "page_id")),
        line("WARC-Date", F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.regexp_replace("url", "[\r\n]+", " ")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        line("X-Payload-Length", F.col("size")),
        F.when(seen, F.concat(line("WARC-Refers-To", F.format_string("<urn:page:%d>", "refers_to")),
                              line("WARC-Profile", F.lit(SAME_PAYLOAD)))).otherwise(""),
        line("Content-Type", F.lit("text/html; charset=utf-8")),
        line("Content-Length", F.when(seen, F.lit(0)).otherwise(F.col("size"))),
        F.lit("\r\n"), F.when(seen, "").otherwise(F.col("payload")),
    ).alias("value")).write.option("lineSep", BETWEEN.decode()).option("maxRecordsPerFile", records_per_file).text(folder)


def reachable(start: np.ndarray, successor: np.ndarray) -> np.ndarray:
    """Which candidates the chain from offset 0 reaches, by pointer jumping.

    `start` is sorted. After k rounds every candidate knows the one 2**k records on, and the
    reached ones are the first 2**k of the chain.
    """
    n = len(start)
    reached = np.zeros(n + 1, bool)  # the last place stands for "no such record"
    if not n or start[0]:
        return reached[:n]
    at = np.minimum(np.searchsorted(start, successor), n - 1)
    jump = np.append(np.where(start[at] == successor, at, n), n)
    reached[0] = True
    while True:
        new = jump[np.flatnonzero(reached)]
        if reached[new[new < n]].all():
            return reached[:n]
        reached[new] = True
        reached[n] = False
        jump = jump[jump]


def records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (lower-case names) and content of each record of one archive."""
    start, successor, found = [], [], []
    for opening in OPENING.finditer(data):
        end = data.find(BETWEEN, opening.end() - 2)
        if end < 0:
            continue
        fields = {k.decode().lower(): v.decode("utf-8", "replace") for k, v in FIELD.findall(data[opening.end(): end].replace(b"\r\n", b"\n"))}
        length = fields.get("content-length", "")
        if length.isdecimal() and end + 8 + int(length) <= len(data):
            start.append(opening.start())
            successor.append(end + 8 + int(length))
            found.append((fields, end + 4, int(length)))
    for i in np.flatnonzero(reachable(np.array(start, np.int64), np.array(successor, np.int64))):
        fields, at, length = found[i]
        yield fields, data[at: at + length]


def read_archives(spark: SparkSession, folder: str, payload: bool = True) -> DataFrame:
    """One row per record of the archives in `folder`.

    Returns page_id, url, record_type, refers_to (null unless a revisit), payload_bytes and
    payload_digest of the full payload (for a revisit, as its header states them), and, if asked
    for, the stored payload.
    """
    number = lambda s: int(re.sub(r"\D", "", s)) if s else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch.column(0):
                rows = [(number(f["warc-record-id"]), f.get("warc-target-uri"), f["warc-type"], number(f.get("warc-refers-to")),
                         *((len(p), hashlib.sha1(p).hexdigest()) if f["warc-type"] == "response"
                           else (int(f["x-payload-length"]), f["warc-payload-digest"].removeprefix("sha1:"))), *[p] * payload)
                        for f, p in records(data.as_py())]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * len(kinds), kinds)], names=names)

    names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", *["payload"] * payload]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), *[pa.binary()] * payload]
    schema = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string" + ", payload binary" * payload
    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(run, schema)
