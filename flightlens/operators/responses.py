"""The landed response log: scanning, classifying and unwrapping API responses.

The log has one row per API response (``seq``, ``endpoint``,
``request_code``, ``collected_at``, ``body``).  A failed call has a NULL
body; a body may also be truncated, HTML, an error envelope or a quota
message.  Nothing here fails on a bad body: it becomes NULL or no row.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.functions import variants as V
from flightlens.functions import text as X

FEEDS = ("flights", "delays")
LOOKUPS = ("airports", "airlines")
SOURCE_TAGS = {
    "flights": "feed_flights",
    "delays": "feed_delays",
    "airports": "lookup_airports",
    "airlines": "lookup_airlines",
}
# Error codes the API uses for exhausted monthly or daily quotas.
QUOTA_CODES = ("month_limit_exceeded", "day_limit_exceeded", "limit_exceeded")

LOG_COLUMNS = ["seq", "endpoint", "request_code", "collected_at"]


def with_document(responses: DataFrame) -> DataFrame:
    """Add ``doc``, the body parsed to a variant, NULL unless it is exactly one JSON value."""
    return responses.withColumn("doc", V.parse_strict("body"))


def read_responses(responses: DataFrame) -> DataFrame:
    """The log under its fixed schema with ``is_valid``; invalid bodies become NULL."""
    doc = with_document(responses)
    valid = F.col("doc").isNotNull()
    return doc.select(*LOG_COLUMNS, valid.alias("is_valid"),
                      F.when(valid, F.col("body")).alias("body"))


def _error_flags() -> tuple[Column, Column]:
    """Whether the parsed body ``doc`` is an API error, and whether it tells of an exhausted quota."""
    doc = F.col("doc")
    is_obj = F.coalesce(V.is_object(doc), F.lit(False))
    err, code, msg = V.field(doc, "error"), V.field(doc, "code"), V.field(doc, "message")
    has_response = V.field(doc, "response").isNotNull()
    api_error = is_obj & ~has_response & (V.truthy(code) | V.truthy(msg) | V.truthy(err))
    err_code = F.when(V.is_object(err), V.string_or_null(V.field(err, "code")))
    msg_text = F.lower(V.string_or_null(msg))
    quota = is_obj & F.coalesce(
        err_code.isin(*QUOTA_CODES)
        | V.string_or_null(code).isin(*QUOTA_CODES)
        | (msg_text.contains("limit") & msg_text.contains("exceed")),
        F.lit(False))
    return api_error.alias("is_api_error"), quota.alias("is_quota_error")


def classify_responses(responses: DataFrame) -> DataFrame:
    """Flag API errors and quota errors, with the error text of API errors."""
    flagged = with_document(responses).select("seq", "doc", *_error_flags())
    err, msg = V.field("doc", "error"), V.field("doc", "message")
    as_text = lambda v: F.when(V.is_string(v), F.try_variant_get(v, "$", "string")).otherwise(F.to_json(v))
    error_text = F.when(F.col("is_api_error"), F.when(V.truthy(err), as_text(err)).otherwise(as_text(msg)))
    return flagged.select("seq", "is_api_error", "is_quota_error", error_text.alias("error_text"))


def parse_records(responses: DataFrame) -> DataFrame:
    """One row per record a response carries, as a variant ``rec``, and one without ``pos`` for a response that carries none.

    A ``response`` list gives its elements in order; an object (even ``{}``)
    gives one row; anything else gives none. Every row tells whether its response is an
    API error or a quota error, so that each body is parsed once for records and errors.
    """
    # As generated rows the parsed bodies are settled: later filters read them and are not pushed into the parse.
    d = with_document(responses).select(F.inline(F.array(F.struct(*LOG_COLUMNS, "doc"))))
    resp = V.field("doc", "response")
    elems = F.coalesce(V.elements(resp), F.when(V.is_object(resp), F.array(resp)))
    return (d.select(*LOG_COLUMNS, *_error_flags(), F.posexplode_outer(elems).alias("pos", "rec"))
            .withColumn("pos", F.col("pos").cast("int")))


def records_of(parsed: DataFrame) -> DataFrame:
    """The records among the rows of ``parse_records``."""
    return parsed.where(F.col("pos").isNotNull()).drop("is_api_error", "is_quota_error")


def unwrap_variants(responses: DataFrame) -> DataFrame:
    """One row per record a response carries, the record kept as a variant ``rec``."""
    return records_of(parse_records(responses))


def error_counts(parsed: DataFrame) -> DataFrame:
    """Responses per endpoint, and the API and quota errors among them; a response landed twice counts once."""
    once = parsed.select("endpoint", "seq", "is_api_error", "is_quota_error").distinct()
    return once.groupBy("endpoint").agg(F.count("*").alias("n_responses"), F.count_if("is_api_error").alias("n_api_errors"),
                                        F.count_if("is_quota_error").alias("n_quota_errors"))


def response_times(responses: DataFrame) -> DataFrame:
    """seq, collected_at and the error flags of every response; one landed several times under a seq counts once."""
    return with_document(responses).select("seq", "collected_at", *_error_flags()).dropDuplicates(["seq"])


def quota_report(times: DataFrame) -> DataFrame:
    """API errors and quota errors per UTC day of collection, and the calls made after the day's first quota error.

    ``times`` is the result of ``response_times``, which is read twice. Days follow the session's time
    zone. Calls at the very moment of the first quota error don't count as later ones.
    """
    dated = times.withColumn("day", F.to_date("collected_at"))
    days = dated.groupBy("day").agg(F.count("*").alias("n_responses"), F.count_if("is_api_error").alias("n_errors"), F.count_if("is_quota_error").alias("n_quota"),
                                    F.min(F.when(F.col("is_quota_error"), F.col("collected_at"))).alias("quota_at"))
    late = (dated.join(days.select("day", "quota_at"), "day").where(F.col("collected_at") > F.col("quota_at"))
            .groupBy("day").agg(F.count("*").alias("n_after_quota")))
    return days.join(late, "day", "left").withColumn("n_after_quota", F.coalesce("n_after_quota", F.lit(0)))


def unwrap_responses(responses: DataFrame) -> DataFrame:
    return unwrap_variants(responses).select(*LOG_COLUMNS, "pos", F.to_json("rec").alias("record"))


def lineage(endpoint_col="endpoint", request_col="request_code", time_col="collected_at"):
    """The ``meta`` struct of a record: requested hub (feeds only), collection time, source tag."""
    e = F.col(endpoint_col)
    tag = F.when(e == "flights", F.lit(SOURCE_TAGS["flights"]))
    for k in ("delays", "airports", "airlines"):
        tag = tag.when(e == k, F.lit(SOURCE_TAGS[k]))
    return F.struct(
        F.when(e.isin(*FEEDS), F.col(request_col)).alias("airport"),
        F.col(time_col).alias("collected_at"),
        tag.alias("source"),
    )


def stamp_lineage(responses: DataFrame) -> DataFrame:
    """Object records with their collection lineage."""
    r = unwrap_variants(responses).where(V.is_object("rec"))
    return r.select("seq", "pos", "endpoint", F.to_json("rec").alias("record"), lineage().alias("meta"))


def scope_to_hubs(responses: DataFrame, hubs: DataFrame) -> DataFrame:
    """Feed records whose ``dep_iata`` string equals a hub code exactly."""
    r = (unwrap_variants(responses)
         .where(F.col("endpoint").isin(*FEEDS))
         .withColumn("dep_iata", V.string_or_null(V.field("rec", "dep_iata"))))
    h = hubs.select(F.col("hub_code").alias("dep_iata"))
    return (r.join(h, "dep_iata", "left_semi")
            .select("seq", "pos", "endpoint", "dep_iata", F.to_json("rec").alias("record")))


def record_counts(responses: DataFrame) -> DataFrame:
    """Per response: endpoint, request_code, seq and ``n``, the number of records it carries."""
    d = with_document(responses)
    resp = V.field("doc", "response")
    elems = V.elements(resp)
    n = F.when(elems.isNotNull(), F.size(elems)).when(V.is_object(resp), F.lit(1)).otherwise(F.lit(0)).cast("long")
    return d.select("endpoint", "request_code", "seq", n.alias("n"))


def collection_counts(responses: DataFrame) -> DataFrame:
    """Responses, records and empty responses per feed and requested hub.

    Record counts come from the array size, so no record is materialised;
    repeated landings of one ``seq`` are collapsed by a map-side-combined
    aggregation before the per-hub totals.
    """
    per_seq = (record_counts(responses.where(F.col("endpoint").isin(*FEEDS)))
               .groupBy("endpoint", "request_code", "seq").agg(F.max("n").alias("n")))
    return hub_counts(per_seq)


def hub_counts(counted: DataFrame) -> DataFrame:
    """Responses, records and empty responses per feed and hub, from one row per response."""
    return (counted.groupBy("endpoint", "request_code")
            .agg(F.count("*").alias("n_responses"),
                 F.sum("n").alias("n_records"),
                 F.count_if(F.col("n") == 0).alias("n_empty")))


def add_counts(current: DataFrame, counted: DataFrame) -> DataFrame:
    """Current counts per feed and hub, increased by those of further responses."""
    return (current.unionByName(hub_counts(counted)).groupBy("endpoint", "request_code")
            .agg(*(F.sum(c).alias(c) for c in ("n_responses", "n_records", "n_empty"))))


def _seq_word() -> Column:
    """The number of the 64-bit word that holds a response's bit."""
    return F.shiftright("seq", 6)


def _seq_bit() -> Column:
    return F.expr("shiftleft(1L, cast(seq & 63 AS int))")


def mark_seen(seen: DataFrame, responses: DataFrame) -> DataFrame:
    """Response numbers seen so far, one bit each and 64 to a row, with those of further responses set too."""
    marks = responses.groupBy(_seq_word().alias("word")).agg(F.bit_or(_seq_bit()).alias("bits"))
    return seen.unionByName(marks).groupBy("word").agg(F.bit_or("bits").alias("bits"))


def not_seen(responses: DataFrame, seen: DataFrame) -> DataFrame:
    """The responses whose numbers are not marked as seen."""
    marked = responses.withColumn("word", _seq_word()).join(seen, "word", "left")
    return marked.where(F.coalesce("bits", F.lit(0)).bitwiseAND(_seq_bit()) == 0).select(responses.columns)


def discover_airlines(responses: DataFrame) -> DataFrame:
    """Cleaned two-character airline codes seen on flight and delay feed records."""
    r = unwrap_variants(responses).where(F.col("endpoint").isin(*FEEDS))
    code = X.clean_code(V.string_or_null(V.field("rec", "airline_iata")))
    return r.select(code.alias("code")).where(X.is_two_alnum("code")).distinct()


def missing_airlines(codes: DataFrame, airlines_raw: DataFrame) -> DataFrame:
    """Discovered codes with no raw airline document, ascending."""
    known = airlines_raw.select(F.col("iata_code").alias("code")).where(F.col("code").isNotNull())
    return codes.join(known, "code", "left_anti").orderBy("code")


def stale_airports(hubs: DataFrame, airports_raw: DataFrame, as_of, hours: int = 24) -> DataFrame:
    """Hubs without a raw airport document collected at or after ``as_of - hours``."""
    limit = F.lit(as_of).cast("timestamp") - F.make_dt_interval(F.lit(0), F.lit(hours))
    fresh = (airports_raw
             .where(F.col("meta.collected_at") >= limit)
             .select(F.col("iata_code").alias("hub_code")))
    return hubs.select("hub_code").join(fresh, "hub_code", "left_anti")


def lookup_refresh_plan(hubs: DataFrame, airports_raw: DataFrame, airlines_raw: DataFrame,
                        responses: DataFrame, as_of, hours: int = 24) -> DataFrame:
    """Lookups a collection run must fetch: stale hub airports and new airlines."""
    airports = stale_airports(hubs, airports_raw, as_of, hours).select(
        F.lit("airport").alias("kind"), F.col("hub_code").alias("code"))
    airlines = missing_airlines(discover_airlines(responses), airlines_raw).select(
        F.lit("airline").alias("kind"), "code")
    return airports.unionByName(airlines).distinct()
