"""Loading raw documents into the four-table warehouse.

Four merge rules meet here, and each is kept separate on purpose:

* airports and airlines take, per code, the latest non-NULL ICAO code and
  name (``max_by`` over non-NULL observations);
* a flight's attributes are fixed by its first record (``min_by``);
* a fact is replaced whole by the latest record (``max_by`` of a struct);
* raw documents (see ``raw_merge``) keep the latest present field.

Raw delay documents are parsed once into ``prepare_delays``; every later
step reads that narrow typed projection.  Dimension observations from
delay records are reduced map-side per code before any shuffle, so a hub
holding a third of all records costs one partial aggregate per task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens import schemas as S
from flightlens.functions import keys as K
from flightlens.functions import text as X
from flightlens.functions import times as TM
from flightlens.functions import variants as V

CODE_MAX = 8
FLIGHT_TEXT_MAX = 32
STATUS_MAX = 32

STRING_FIELDS = ["flight_icao", "flight_number", "airline_iata", "airline_icao", "dep_iata", "dep_icao",
                 "arr_iata", "arr_icao", "status", "dep_estimated_utc", "arr_time_utc", "arr_estimated_utc"]
VALUE_FIELDS = ["dep_delay", "arr_delay", "total_delay", "dep_delayed", "arr_delayed", "delayed", "duration"]
# Each delay and its alternative spelling, the first taking precedence when present and not null.
DELAY_SPELLINGS = {"dep_delay": "dep_delayed", "arr_delay": "arr_delayed", "total_delay": "delayed"}
TIME_FIELDS = ["dep_estimated_utc", "arr_time_utc", "arr_estimated_utc"]
FACT_VALUES = ["status", "dep_estimated_utc", "arr_time_utc", "arr_estimated_utc",
               "dep_delay", "arr_delay", "total_delay", "duration", "collected_at"]


# ---------------------------------------------------------------------------
# Scans
# ---------------------------------------------------------------------------

def scan_raw_delays(delays_raw: DataFrame) -> DataFrame:
    """Project raw delay documents to the fields the load uses, as text."""
    p = F.try_parse_json("payload")
    d = delays_raw.select("flight_iata", "dep_time_utc", p.alias("p"), "meta")
    cols = [F.col("flight_iata"), F.col("dep_time_utc")]
    cols += [V.text_or_json(V.field("p", f)).alias(f) for f in STRING_FIELDS]
    cols += [V.value_text(V.field("p", f)).alias(f) for f in VALUE_FIELDS]
    cols += [F.col("meta.airport").alias("hub"), F.col("meta.collected_at").alias("collected_at")]
    return d.select(*cols)


def scan_raw_lookups(airports_raw: DataFrame, airlines_raw: DataFrame) -> DataFrame:
    """Code, ICAO code, name and collection time of raw airport and airline documents."""
    def one(df, kind):
        p = F.try_parse_json("payload")
        return df.select(F.lit(kind).alias("kind"), "iata_code",
                         V.string_or_null(V.field(p, "icao_code")).alias("icao_code"),
                         V.string_or_null(V.field(p, "name")).alias("name"),
                         F.col("meta.collected_at").alias("collected_at"))
    return one(airports_raw, "airport").unionByName(one(airlines_raw, "airline"))


# ---------------------------------------------------------------------------
# Typing and validation
# ---------------------------------------------------------------------------

def _delay_order():
    """(meta.collected_at, flight_iata, dep_time_utc), NULLs first."""
    ca, fi, dt = F.col("collected_at"), F.col("flight_iata"), F.col("dep_time_utc")
    return F.struct(ca.isNotNull().alias("a0"), ca.alias("a"), fi.isNotNull().alias("b0"), fi.alias("b"),
                    dt.isNotNull().alias("c0"), dt.alias("c"))


def prepare_delays(delays_raw: DataFrame) -> DataFrame:
    """Parse each raw delay document once into the typed, validated columns the load needs.

    Columns: key columns, codes (strings only), text fields, typed times and
    integers (``*_wide`` keep 32-bit overflow visible), ``outcome``,
    ``reason``, ``collected_at``, ``hub`` and the record order ``ord``.
    """
    # All fields are taken from a document in one go, and each delay is chosen before it is converted.
    p = V.fields(F.try_parse_json("payload"), ["flight_iata", "dep_time_utc", *STRING_FIELDS, *VALUE_FIELDS])
    d = delays_raw.select("flight_iata", "dep_time_utc", "payload", p.alias("p"),
                          F.col("meta.collected_at").alias("collected_at"), F.col("meta.airport").alias("hub"))
    fld = lambda f: F.col(f"p.{f}")
    d = d.select("*", *[F.when(fld(main).isNotNull() & ~V.is_json_null(fld(main)), fld(main)).otherwise(fld(alt)).alias(f"v_{main}")
                        for main, alt in DELAY_SPELLINGS.items()])
    cols = [F.col("flight_iata"), F.col("dep_time_utc"), F.col("payload"), F.col("collected_at"), F.col("hub")]
    # Strings as stored, for length checks and codes.
    for f in ["flight_iata", "flight_icao", "flight_number", "airline_iata", "airline_icao",
              "dep_iata", "dep_icao", "arr_iata", "arr_icao"]:
        cols.append(V.string_or_null(fld(f)).alias(f"s_{f}"))
    for f in ["flight_icao", "flight_number", "airline_icao", "dep_icao", "arr_icao", "status"]:
        cols.append(V.text_or_json(fld(f)).alias(f"t_{f}"))
    dep = fld("dep_time_utc")
    cols.append(dep.alias("v_dep_time"))
    for f in TIME_FIELDS:
        cols.append(fld(f).alias(f"v_{f}"))
    for main in DELAY_SPELLINGS:
        cols.append(V.lenient_int_wide(f"v_{main}").alias(f"{main}_wide"))
    cols.append(V.lenient_int_wide(fld("duration")).alias("duration_wide"))
    t = d.select(*cols)

    def parsed(vcol):
        return TM.parse_utc(V.string_or_null(vcol))

    t = t.select(
        "*",
        parsed(F.col("v_dep_time")).alias("dep_time_parsed"),
        *[parsed(F.col(f"v_{f}")).alias(f) for f in TIME_FIELDS],
    )
    # As generated rows, the typed columns are settled: a later filter reads them and is not pushed into the parse.
    t = t.select(F.inline(F.array(F.struct("*"))))
    too_long_code = reduce(lambda a, b: a | b, [
        F.coalesce(F.length(F.col(f"s_{f}")) > CODE_MAX, F.lit(False))
        for f in ["airline_iata", "airline_icao", "dep_iata", "dep_icao", "arr_iata", "arr_icao"]])
    too_long_flight = reduce(lambda a, b: a | b, [
        F.coalesce(F.length(F.col(f"s_{f}")) > FLIGHT_TEXT_MAX, F.lit(False))
        for f in ["flight_iata", "flight_icao", "flight_number"]])
    dep_v = F.col("v_dep_time")
    no_dep = dep_v.isNull() | V.is_json_null(dep_v) | (F.coalesce(V.string_or_null(dep_v), F.lit("x")) == "")
    bad_time = lambda f: (F.col(f"v_{f}").isNotNull() & ~V.is_json_null(F.col(f"v_{f}")) & F.col(f).isNull())
    overflow = reduce(lambda a, b: a | b, [V.outside_int32(F.col(f"{c}_wide"))
                                           for c in ["dep_delay", "arr_delay", "total_delay", "duration"]])
    reason = (F.when(too_long_code, F.lit("code longer than 8 characters"))
              .when(too_long_flight, F.lit("flight code or number longer than 32 characters"))
              .when(no_dep, F.lit("no departure time"))
              .when(F.coalesce(F.length("t_status") > STATUS_MAX, F.lit(False)),
                    F.lit("status longer than 32 characters"))
              .when(F.col("dep_time_parsed").isNull(), F.lit("unparsable departure time"))
              .when(reduce(lambda a, b: a | b, [bad_time(f) for f in TIME_FIELDS]),
                    F.lit("unparsable estimated or arrival time"))
              .when(overflow, F.lit("delay or duration outside 32-bit range")))
    outcome = (F.when(too_long_code | too_long_flight, F.lit("rejected"))
               .when(no_dep, F.lit("skipped"))
               .when(reason.isNotNull(), F.lit("rejected"))
               .otherwise(F.lit("ok")))
    t = t.withColumn("outcome", outcome).withColumn("reason", reason)
    for c in ["dep_delay", "arr_delay", "total_delay", "duration"]:
        t = t.withColumn(c, V.to_bigint(F.col(f"{c}_wide")))
    return (t.withColumn("ord", _delay_order())
            .withColumn("dep_code", X.nonempty("s_dep_iata"))
            .withColumn("arr_code", X.nonempty("s_arr_iata"))
            .withColumn("airline_code", X.nonempty("s_airline_iata"))
            .withColumn("flight_code", X.nonempty("flight_iata"))
            .drop("p", "v_dep_time", *[f"v_{f}" for f in TIME_FIELDS]))


def normalize_delays(delays_raw: DataFrame) -> DataFrame:
    """Typed delay documents: chosen delay spelling, lenient integers, parsed UTC times."""
    t = prepare_delays(delays_raw)
    return t.select("flight_iata", "dep_time_utc", "dep_time_parsed", *TIME_FIELDS,
                    "dep_delay", "arr_delay", "total_delay", "duration", "collected_at")


def validate_records(delays_raw: DataFrame) -> DataFrame:
    """Whether the load uses (ok), skips (no departure time) or rejects each raw delay document."""
    return prepare_delays(delays_raw).select("flight_iata", "dep_time_utc", "outcome", "reason")


# ---------------------------------------------------------------------------
# Dimensions
# ---------------------------------------------------------------------------

def _lookup_rows(raw: DataFrame) -> DataFrame:
    """Raw lookup documents with their typed fields and whether they fit the table."""
    p = F.try_parse_json("payload")
    r = raw.select("iata_code", "payload", p.alias("p"), F.col("meta.collected_at").alias("collected_at"))
    icao = V.string_or_null(V.field("p", "icao_code"))
    name = V.string_or_null(V.field("p", "name"))
    fits = ((F.length("iata_code") <= CODE_MAX) & F.coalesce(F.length(icao) <= CODE_MAX, F.lit(True)))
    return r.select("iata_code", "payload", "collected_at", icao.alias("icao_code"), name.alias("name"),
                    ((F.col("iata_code").isNotNull()) & (F.col("iata_code") != "")).alias("has_code"),
                    fits.alias("fits"))


def _rank(src, ca=None, b=None, c=None, sub=0):
    """Observation order shared by all dimension sources: source, then time and ties."""
    null_ts = F.lit(None).cast("timestamp")
    null_s = F.lit(None).cast("string")
    ca = null_ts if ca is None else ca
    b = null_s if b is None else b
    c = null_s if c is None else c
    return F.struct(F.lit(src).alias("src"), ca.isNotNull().alias("a0"), ca.alias("a"),
                    b.isNotNull().alias("b0"), b.alias("b"), c.isNotNull().alias("c0"), c.alias("c"),
                    F.lit(sub).alias("sub"))


def infer_dimension_members(prepared: DataFrame) -> DataFrame:
    """Airport and airline codes that usable delay records introduce."""
    d = prepared.where(F.col("outcome") != "rejected")
    members = d.select(F.explode(F.array(
        F.struct(F.lit("airport").alias("kind"), F.col("dep_code").alias("iata_code")),
        F.struct(F.lit("airport").alias("kind"), F.col("arr_code").alias("iata_code")),
        F.struct(F.lit("airline").alias("kind"), F.col("airline_code").alias("iata_code")),
    )).alias("m")).select("m.*")
    return members.where(F.col("iata_code").isNotNull()).distinct()


def _dimension_observations(kind: str, current: DataFrame, raw: DataFrame, prepared: DataFrame) -> DataFrame:
    """Observations of codes: current rows, fitting lookups, usable delay records.

    ``icao_rank`` and ``name_rank`` order them, oldest first. A current value keeps the order
    it was stored with; one without comes before everything else.
    """
    stored = lambda c: F.coalesce(*([F.col(c)] if c in current.columns else []), _rank(0).cast(S.MEMBER_ORDER))
    cur = current.select(F.col("iata_code").alias("code"), "icao_code", "name",
                         stored("icao_ord").alias("icao_rank"), stored("name_ord").alias("name_rank"))
    lk = _lookup_rows(raw).where(F.col("has_code") & F.col("fits"))
    look = lk.select(F.col("iata_code").alias("code"), "icao_code", "name",
                     _rank(1, F.col("collected_at"), F.xxhash64("payload").cast("string")).alias("rank"))
    d = prepared.where(F.col("outcome") != "rejected")
    if kind == "airport":
        pairs = F.array(
            F.struct(F.col("dep_code").alias("code"), F.col("t_dep_icao").alias("icao_code"), F.lit(0).alias("sub")),
            F.struct(F.col("arr_code").alias("code"), F.col("t_arr_icao").alias("icao_code"), F.lit(1).alias("sub")))
    else:
        pairs = F.array(F.struct(F.col("airline_code").alias("code"), F.col("t_airline_icao").alias("icao_code"),
                                 F.lit(0).alias("sub")))
    ex = d.select("collected_at", "flight_iata", "dep_time_utc", F.explode(pairs).alias("o"))
    dl = ex.where(F.col("o.code").isNotNull()).select(
        F.col("o.code").alias("code"), F.col("o.icao_code").alias("icao_code"),
        F.lit(None).cast("string").alias("name"),
        F.struct(F.lit(2).alias("src"), F.col("collected_at").isNotNull().alias("a0"), F.col("collected_at").alias("a"),
                 F.col("flight_iata").isNotNull().alias("b0"), F.col("flight_iata").alias("b"),
                 F.col("dep_time_utc").isNotNull().alias("c0"), F.col("dep_time_utc").alias("c"),
                 F.col("o.sub").alias("sub")).alias("rank"))
    new = look.unionByName(dl).withColumn("rank", F.col("rank").cast(S.MEMBER_ORDER))
    return cur.unionByName(new.select("code", "icao_code", "name", F.col("rank").alias("icao_rank"),
                                      F.col("rank").alias("name_rank")))


def merge_dimension(kind: str, current: DataFrame, raw: DataFrame, prepared: DataFrame) -> DataFrame:
    """``upsert_dimension`` with the orders of the chosen values, for the store."""
    id_col = "airport_id" if kind == "airport" else "airline_id"
    obs = _dimension_observations(kind, current, raw, prepared)
    merged = (obs.groupBy("code")
              .agg(F.max(F.when(F.col("icao_code").isNotNull(), F.struct("icao_rank", "icao_code"))).alias("icao"),
                   F.max(F.when(F.col("name").isNotNull(), F.struct("name_rank", "name"))).alias("named")))
    ids = current.select(F.col("iata_code").alias("code"), F.col(id_col).alias("old_id"))
    table = "airports" if kind == "airport" else "airlines"
    return (merged.join(ids, "code", "left")
            .select(F.coalesce("old_id", K.surrogate_id(table, "code")).alias(id_col),
                    F.col("code").alias("iata_code"), "icao.icao_code", "named.name",
                    F.col("icao.icao_rank").alias("icao_ord"), F.col("named.name_rank").alias("name_ord")))


def upsert_dimension(kind: str, current: DataFrame, raw: DataFrame, prepared: DataFrame) -> DataFrame:
    """One row per code: latest non-NULL ICAO code and name, existing ids kept, new ids hashed."""
    return merge_dimension(kind, current, raw, prepared).drop("icao_ord", "name_ord")


def upsert_airports(current: DataFrame, airports_raw: DataFrame, prepared: DataFrame) -> DataFrame:
    return upsert_dimension("airport", current, airports_raw, prepared)


def upsert_airlines(current: DataFrame, airlines_raw: DataFrame, prepared: DataFrame) -> DataFrame:
    return upsert_dimension("airline", current, airlines_raw, prepared)


# ---------------------------------------------------------------------------
# Flights and facts
# ---------------------------------------------------------------------------

def flights_with_codes(flights: DataFrame, airports: DataFrame, airlines: DataFrame) -> DataFrame:
    """Flights with their departure, arrival and airline codes looked up through their ids.

    Airports and airlines are dimension tables; the planner broadcasts them
    when their statistics are under the broadcast threshold and falls back
    to a shuffle join otherwise.
    """
    dep = airports.select(F.col("airport_id").alias("dep_airport_id"), F.col("iata_code").alias("dep_airport"))
    arr = airports.select(F.col("airport_id").alias("arr_airport_id"), F.col("iata_code").alias("arr_airport"))
    al = airlines.select("airline_id", F.col("iata_code").alias("airline"))
    return (flights.join(dep, "dep_airport_id", "left")
            .join(arr, "arr_airport_id", "left")
            .join(al, "airline_id", "left"))


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]):
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


ROUTE = ["flight_code", "dep_code", "arr_code"]


def build_flights(current: DataFrame, airports: DataFrame, airlines: DataFrame,
                  prepared: DataFrame) -> DataFrame:
    """The new flights table: current flights unchanged, plus one row per new route key.

    A new flight's ICAO code, number and airline come from its key's first
    usable record and never change afterwards.
    """
    cur = flights_with_codes(current, airports, airlines)
    cur_keys = cur.select(X.nonempty("flight_iata").alias("flight_code"), X.nonempty("dep_airport").alias("dep_code"),
                          X.nonempty("arr_airport").alias("arr_code")).distinct()
    d = prepared.where(F.col("outcome") != "rejected")
    first = (d.groupBy(*ROUTE)
             .agg(F.min_by(F.struct(F.col("t_flight_icao").alias("flight_icao"),
                                    F.col("t_flight_number").alias("flight_number"),
                                    F.col("s_airline_iata").alias("airline")), "ord").alias("f")))
    new = first.join(cur_keys, _null_safe_on(first, cur_keys, ROUTE), "left_anti")
    dep = airports.select(F.col("iata_code").alias("dep_code"), F.col("airport_id").alias("dep_airport_id"))
    arr = airports.select(F.col("iata_code").alias("arr_code"), F.col("airport_id").alias("arr_airport_id"))
    al = airlines.select(F.col("iata_code").alias("al_code"), "airline_id")
    new = (new.join(dep, "dep_code", "left").join(arr, "arr_code", "left")
           .join(al, F.col("f.airline") == F.col("al_code"), "left"))
    new_rows = new.select(
        K.surrogate_id("flights", "flight_code", "dep_airport_id", "arr_airport_id").alias("flight_id"),
        F.col("flight_code").alias("flight_iata"), F.col("f.flight_icao").alias("flight_icao"),
        F.col("f.flight_number").alias("flight_number"), "airline_id", "dep_airport_id", "arr_airport_id")
    cols = ["flight_id", "flight_iata", "flight_icao", "flight_number", "airline_id",
            "dep_airport_id", "arr_airport_id"]
    return current.select(*cols).unionByName(new_rows.select(*cols))


def build_flights_view(flights: DataFrame, airports: DataFrame, airlines: DataFrame) -> DataFrame:
    """Flights as codes: flight_id, flight_iata, dep_airport, arr_airport, flight_icao, flight_number, airline."""
    return flights_with_codes(flights, airports, airlines).select(
        "flight_id", "flight_iata", "dep_airport", "arr_airport", "flight_icao", "flight_number", "airline")


def upsert_flight_delays(current: DataFrame, flights: DataFrame, airports: DataFrame,
                         prepared: DataFrame) -> DataFrame:
    """The new fact table: per (flight, departure) the last usable record replaces all values."""
    dep = airports.select(F.col("iata_code").alias("dep_code"), F.col("airport_id").alias("dep_airport_id"))
    arr = airports.select(F.col("iata_code").alias("arr_code"), F.col("airport_id").alias("arr_airport_id"))
    route_ids = (flights.groupBy(X.nonempty("flight_iata").alias("flight_iata"), "dep_airport_id", "arr_airport_id")
                 .agg(F.min("flight_id").alias("flight_id")))
    ok = (prepared.where(F.col("outcome") == "ok")
          .join(dep, "dep_code", "left").join(arr, "arr_code", "left"))
    keyed = ok.join(route_ids,
                    ok["flight_code"].eqNullSafe(route_ids["flight_iata"])
                    & ok["dep_airport_id"].eqNullSafe(route_ids["dep_airport_id"])
                    & ok["arr_airport_id"].eqNullSafe(route_ids["arr_airport_id"]), "inner")
    values = F.struct(F.col("t_status").alias("status"),
                      *[F.col(c) for c in TIME_FIELDS],
                      *[F.col(c).cast("int").alias(c) for c in ["dep_delay", "arr_delay", "total_delay", "duration"]],
                      F.col("collected_at"))
    latest = (keyed.groupBy(route_ids["flight_id"].alias("flight_id"), F.col("dep_time_parsed").alias("dep_time_utc"))
              .agg(F.max_by(values, "ord").alias("v")))
    cur = current.select("delay_id", "flight_id", "dep_time_utc", F.struct(*FACT_VALUES).alias("cv"))
    joined = cur.join(latest, ["flight_id", "dep_time_utc"], "full_outer")
    chosen = F.when(F.col("v").isNotNull(), F.col("v")).otherwise(F.col("cv"))
    out = joined.select(
        F.coalesce("delay_id", K.surrogate_id("flight_delays", "flight_id", "dep_time_utc")).alias("delay_id"),
        "flight_id", "dep_time_utc", chosen.alias("x"))
    return out.select("delay_id", "flight_id", F.col("x.status").alias("status"), "dep_time_utc",
                      *[F.col(f"x.{c}").alias(c) for c in FACT_VALUES if c != "status"])


def facts_with_codes(flight_delays: DataFrame, flights: DataFrame, airports: DataFrame,
                     airlines: DataFrame) -> DataFrame:
    """Facts identified by their flight's codes, as the load returns them."""
    fv = build_flights_view(flights, airports, airlines).select("flight_id", "flight_iata", "dep_airport",
                                                                 "arr_airport")
    return flight_delays.join(fv, "flight_id", "left").select(
        "flight_iata", "dep_airport", "arr_airport", "dep_time_utc", *FACT_VALUES[:-1], "collected_at")


def resolve_keys(prepared: DataFrame, airports: DataFrame, airlines: DataFrame, flights: DataFrame) -> DataFrame:
    """Warehouse ids of the codes on each usable raw delay document."""
    d = prepared.where(F.col("outcome") != "rejected")
    dep = airports.select(F.col("iata_code").alias("dep_code"), F.col("airport_id").alias("dep_airport_id"))
    arr = airports.select(F.col("iata_code").alias("arr_code"), F.col("airport_id").alias("arr_airport_id"))
    al = airlines.select(F.col("iata_code").alias("airline_code"), "airline_id")
    r = d.join(dep, "dep_code", "left").join(arr, "arr_code", "left").join(al, "airline_code", "left")
    route_ids = (flights.groupBy(F.col("flight_iata").alias("f_iata"), F.col("dep_airport_id").alias("f_dep"),
                                 F.col("arr_airport_id").alias("f_arr"))
                 .agg(F.min("flight_id").alias("flight_id")))
    r = r.join(route_ids, r["flight_iata"].eqNullSafe(route_ids["f_iata"])
               & r["dep_airport_id"].eqNullSafe(route_ids["f_dep"])
               & r["arr_airport_id"].eqNullSafe(route_ids["f_arr"]), "left")
    return r.select("flight_iata", "dep_time_utc", "dep_airport_id", "arr_airport_id", "airline_id", "flight_id")


# ---------------------------------------------------------------------------
# Quarantine, counts, audits
# ---------------------------------------------------------------------------

def quarantine(prepared: DataFrame, airports_raw: DataFrame | None = None,
               airlines_raw: DataFrame | None = None) -> DataFrame:
    """Rejected raw records with the reason, for inspection and replay."""
    rej = prepared.where(F.col("outcome") == "rejected").select(
        "flight_iata", "dep_time_utc", F.lit("delays_raw").alias("source"), F.lit(None).cast("string").alias("code"),
        "reason", "payload")

    def bad_lookups(raw, name):
        lk = _lookup_rows(raw).where(F.col("has_code") & ~F.col("fits"))
        return lk.select(F.lit(None).cast("string").alias("flight_iata"),
                         F.lit(None).cast("string").alias("dep_time_utc"), F.lit(name).alias("source"),
                         F.col("iata_code").alias("code"), F.lit("code longer than 8 characters").alias("reason"),
                         "payload")
    out = rej
    for raw, name in ((airports_raw, "airports_raw"), (airlines_raw, "airlines_raw")):
        if raw is not None:
            out = out.unionByName(bad_lookups(raw, name))
    return out


def quarantine_summary(prepared: DataFrame, airports_raw: DataFrame | None = None,
                       airlines_raw: DataFrame | None = None) -> DataFrame:
    """Rejected raw records per source table and reason, to watch feed quality between loads."""
    return (quarantine(prepared, airports_raw, airlines_raw)
            .groupBy("source", "reason").agg(F.count("*").cast("long").alias("n_records")))


def load_counts(prepared: DataFrame, airports_raw: DataFrame, airlines_raw: DataFrame) -> DataFrame:
    """Records one load processes, and how many failed; skipped records count nowhere.

    All three inputs are reduced to (kind, ok) rows and counted in a single
    aggregation, which yields exactly one row even on empty input.
    """
    def lookups(raw, kind):
        return (_lookup_rows(raw).where(F.col("has_code"))
                .select(F.lit(kind).alias("kind"), F.col("fits").alias("ok")))
    delays = (prepared.where(F.col("outcome") != "skipped")
              .select(F.lit("delay").alias("kind"), (F.col("outcome") == "ok").alias("ok")))
    rows = lookups(airports_raw, "airport").unionByName(lookups(airlines_raw, "airline")).unionByName(delays)
    k, ok = F.col("kind"), F.col("ok")
    return rows.agg(F.count_if((k == "airport") & ok).cast("long").alias("n_airports"),
                    F.count_if((k == "airline") & ok).cast("long").alias("n_airlines"),
                    F.count_if((k == "delay") & ok).cast("long").alias("n_delays"),
                    F.count_if(~ok).cast("long").alias("n_errors"))


# Every rule of the warehouse by table: what it forbids, and of which columns.
RULES = {
    "airports": {"pk": ("repeats", ["airport_id"]), "unique_iata": ("repeats", ["iata_code"]), "not_null_iata": ("nulls", ["iata_code"])},
    "airlines": {"pk": ("repeats", ["airline_id"]), "unique_iata": ("repeats", ["iata_code"]), "not_null_iata": ("nulls", ["iata_code"])},
    "flights": {"pk": ("repeats", ["flight_id"]), "fk_airline": ("airlines", ["airline_id"]),
                "fk_dep_airport": ("airports", ["dep_airport_id"]), "fk_arr_airport": ("airports", ["arr_airport_id"])},
    "flight_delays": {"pk": ("repeats", ["delay_id"]), "not_null_flight_id": ("nulls", ["flight_id"]),
                      "unique_flight_departure": ("repeats", ["flight_id", "dep_time_utc"]), "fk_flight": ("flights", ["flight_id"])},
}


def _rule_keys(name: str, table: DataFrame) -> DataFrame:
    """The keys a table contributes to every rule that concerns it, found in one scan.

    `used` is 1 where the rule restricts the row, and 0 where the row only defines a key that others refer to.
    """
    def key(owner, rule, columns, used, when):
        parts = {"bigint": None, "string": None, "timestamp": None}
        for c in columns:
            parts[table.schema[c].dataType.simpleString()] = c
        values = [(F.col(c) if c else F.lit(None)).cast(t).alias(f"k_{t}") for t, c in parts.items()]
        return F.when(when, F.struct(F.lit(owner).alias("table_name"), F.lit(rule).alias("rule"), *values, F.lit(used).alias("used")))

    filled = lambda columns: reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])
    keys = []
    for owner, rules in RULES.items():
        for rule, (forbids, columns) in rules.items():
            if owner == name:
                keys.append(key(owner, rule, columns, 1, ~filled(columns) if forbids == "nulls" else filled(columns)))
            elif forbids == name:
                keys.append(key(owner, rule, table.columns[:1], 0, filled(table.columns[:1])))
    return table.select(F.inline(F.array_compact(F.array(*keys))))


def audit_constraints(airports: DataFrame, airlines: DataFrame, flights: DataFrame,
                      flight_delays: DataFrame) -> DataFrame:
    """Breaches of the warehouse's primary-key, unique, not-null and foreign-key rules (14 rows).

    Each table is scanned once, and all keys are counted in one aggregation, which every task begins before
    the shuffle. Keys with a null part repeat nothing and refer to nothing.
    """
    tables = {"airports": airports, "airlines": airlines, "flights": flights, "flight_delays": flight_delays}
    seen = reduce(DataFrame.unionByName, [_rule_keys(n, t.select(*S.WAREHOUSE_TABLES[n].fieldNames())) for n, t in tables.items()])
    counts = seen.groupBy("table_name", "rule", "k_bigint", "k_string", "k_timestamp").agg(
        F.sum("used").alias("n"), F.count_if(F.col("used") == 0).alias("defined"))
    kinds = [(t, r, forbids if forbids in ("repeats", "nulls") else "unknown") for t, rules in RULES.items() for r, (forbids, _) in rules.items()]
    rules = airports.sparkSession.createDataFrame(kinds, "table_name string, rule string, forbids string")
    breach = F.when(F.col("forbids") == "repeats", F.col("n") > 1).when(F.col("forbids") == "unknown", F.col("defined") == 0).otherwise(F.lit(True))
    return (rules.join(counts, ["table_name", "rule"], "left").groupBy("table_name", "rule")
            .agg(F.coalesce(F.sum(F.when(breach, F.col("n"))), F.lit(0)).cast("long").alias("violations")))


def duplicate_flight_keys(flights: DataFrame, flight_delays: DataFrame) -> DataFrame:
    """Route keys stored more than once, with their flight and fact counts.

    Facts are first reduced to a count per flight (map-side combined), so
    only one row per flight meets the group join.
    """
    key = ["flight_iata", "dep_airport_id", "arr_airport_id"]
    groups = (flights.groupBy(*key).agg(F.count("*").alias("n_flights"))
              .where(F.col("n_flights") > 1))
    members = flights.join(groups.select(*[F.col(k).alias(f"g_{k}") for k in key]),
                           reduce(lambda a, b: a & b, [flights[k].eqNullSafe(F.col(f"g_{k}")) for k in key]),
                           "left_semi").select("flight_id", *key)
    per_flight = flight_delays.groupBy("flight_id").agg(F.count("*").alias("n"))
    facts = (members.join(per_flight, "flight_id", "left")
             .groupBy(*key).agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_facts")))
    return groups.join(facts, _null_safe_on(groups, facts, key), "left").select(
        *[groups[k] for k in key], "n_flights", F.coalesce("n_facts", F.lit(0)).cast("long").alias("n_facts"))


def assign_keys(airports: DataFrame) -> DataFrame:
    """The surrogate id the load assigns to each airport code."""
    return (airports.select("iata_code").distinct()
            .select("iata_code", K.surrogate_id("airports", "iata_code").alias("key_id")))
