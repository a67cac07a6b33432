"""Runnable queries: each takes a SparkSession and the folder of landed tables.

Every function reads the whole tables it needs from ``folder`` and returns
a DataFrame; jobs that publish tables write under a fresh folder of the
session's ``spark.checkpoint.dir`` (see ``workspace``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightlens import schemas as S
from flightlens import session
from flightlens.operators import history as H
from flightlens.operators import model as M
from flightlens.operators import model_store as MS
from flightlens.operators import raw_merge as RM
from flightlens.operators import reports as P
from flightlens.operators import responses as R
from flightlens.operators import warehouse as W
from flightlens.plans import collect as C
from flightlens.plans import load as L
from flightlens.plans import repair
from flightlens.plans import report as RP
from flightlens.plans import train as TR
from flightlens.plans import workspace as WS
from flightlens.sources.store import TableStore
from flightlens.sources.tables import landed_glob, read_table, read_tables
from flightlens.streaming import jobs as ST

# Freshness check time and limit of the lookup refresh plan.
AS_OF = "2026-04-05 00:00:00"
FRESH_HOURS = 24
# Report filters of the standard filtered view: no search, pair averages in [20, 60] minutes.
REPORT_SEARCH = ""
REPORT_LO = 20.0
REPORT_HI = 60.0
AIRLINE_SEARCH = "air"
TOP_K = 10

WAREHOUSE = ("flight_delays", "flights", "airports", "airlines")


def _prep(spark: SparkSession) -> SparkSession:
    return session.prepare(spark)


def _log(spark, folder):
    return read_table(_prep(spark), folder, "api_responses")


def _warehouse(spark, folder) -> dict[str, DataFrame]:
    return read_tables(_prep(spark), folder, *WAREHOUSE)


def _pairs(spark, folder) -> DataFrame:
    t = _warehouse(spark, folder)
    return P.pair_summary(t["flight_delays"], t["flights"], t["airports"], t["airlines"])


def _default_pairs(spark, folder) -> DataFrame:
    return P.default_pairs(_pairs(spark, folder))


def _report_pairs(spark, folder) -> DataFrame:
    return P.filter_pairs(P.label_pairs(_pairs(spark, folder)), search=REPORT_SEARCH, lo=REPORT_LO, hi=REPORT_HI)


def _detail(spark, folder) -> DataFrame:
    t = _warehouse(spark, folder)
    return P.delay_detail(t["flight_delays"], t["flights"], t["airports"], t["airlines"])


# --- response log ----------------------------------------------------------

def read_responses(spark, folder):
    return R.read_responses(_log(spark, folder))


def classify_responses(spark, folder):
    return R.classify_responses(_log(spark, folder))


def unwrap_responses(spark, folder):
    return R.unwrap_responses(_log(spark, folder))


def stamp_lineage(spark, folder):
    return R.stamp_lineage(_log(spark, folder))


def scope_to_hubs(spark, folder):
    return R.scope_to_hubs(_log(spark, folder), read_table(spark, folder, "hubs"))


def collection_counts(spark, folder):
    return R.collection_counts(_log(spark, folder))


def discover_airlines(spark, folder):
    return R.discover_airlines(_log(spark, folder))


def missing_airlines(spark, folder):
    return R.missing_airlines(R.discover_airlines(_log(spark, folder)), read_table(spark, folder, "airlines_raw"))


def stale_airports(spark, folder):
    _prep(spark)
    return R.stale_airports(read_table(spark, folder, "hubs"), read_table(spark, folder, "airports_raw"),
                            AS_OF, FRESH_HOURS)


def lookup_refresh_plan(spark, folder):
    _prep(spark)
    t = read_tables(spark, folder, "hubs", "airports_raw", "airlines_raw", "api_responses")
    return R.lookup_refresh_plan(t["hubs"], t["airports_raw"], t["airlines_raw"], t["api_responses"],
                                 AS_OF, FRESH_HOURS)


def quota_report(spark, folder):
    """Errors per collection day, and calls made after the quota ran out."""
    return R.quota_report(WS.materialize(R.response_times(_log(spark, folder))))


# --- raw documents -----------------------------------------------------------

def _merge_one(spark, folder, table, fn):
    log = _log(spark, folder)
    merged = fn(read_table(spark, folder, table), log)
    store = TableStore(spark, WS.fresh(spark, f"merge-{table}"))
    store.write({table: merged})
    return store.read(table).select(*S.ALL_TABLES[table].fieldNames())


def merge_raw_delays(spark, folder):
    return _merge_one(spark, folder, "delays_raw", RM.merge_raw_delays)


def merge_raw_flights(spark, folder):
    return _merge_one(spark, folder, "flights_raw", RM.merge_raw_flights)


def merge_raw_airports(spark, folder):
    return _merge_one(spark, folder, "airports_raw", RM.merge_raw_airports)


def merge_raw_airlines(spark, folder):
    return _merge_one(spark, folder, "airlines_raw", RM.merge_raw_airlines)


def delay_history(spark, folder):
    """Every version of each departure's status and delays, as published."""
    log = _log(spark, folder)
    store = TableStore(spark, WS.fresh(spark, "delay-history"))
    store.write({"delay_history": H.delay_history(read_table(spark, folder, "delays_raw"), log)})
    return store.read("delay_history")


def _seeded_store(spark, folder, name, raw=(), warehouse=()) -> TableStore:
    """A fresh store holding the landed raw and warehouse tables as its current state."""
    store = TableStore(spark, WS.fresh(spark, name))
    if raw:
        C.seed_raw(store, read_tables(spark, folder, *raw))
    if warehouse:
        store.write(read_tables(spark, folder, *warehouse))
    return store


def collect_feeds(spark, folder):
    _prep(spark)
    store = _seeded_store(spark, folder, "collect", raw=S.RAW_TABLES)
    return C.collect_feeds(_log(spark, folder), store)


def ingest_stream(spark, folder):
    _prep(spark)
    store = _seeded_store(spark, folder, "ingest", raw=S.RAW_TABLES)
    q = ST.ingest_stream(spark, landed_glob(folder, "api_responses"), store, store.root + "/_checkpoint",
                         base_path=folder)
    q.awaitTermination()
    return RM.as_collections({t: store.read(t) for t in S.RAW_TABLES})


def refresh_stream(spark, folder):
    _prep(spark)
    store = _seeded_store(spark, folder, "refresh", raw=S.RAW_TABLES, warehouse=WAREHOUSE)
    q = ST.refresh_stream(spark, landed_glob(folder, "api_responses"), store, store.root + "/_checkpoint",
                          base_path=folder)
    q.awaitTermination()
    t = {n: store.read(n) for n in WAREHOUSE}
    return W.facts_with_codes(t["flight_delays"], t["flights"], t["airports"], t["airlines"])


def collection_counts_stream(spark, folder):
    _prep(spark)
    store = TableStore(spark, WS.fresh(spark, "collection-counts"))
    q = ST.collection_counts_stream(spark, landed_glob(folder, "api_responses"), store,
                                    store.root + "/_checkpoint", base_path=folder)
    q.awaitTermination()
    return store.read("collection_counts").select("endpoint", "request_code", "n_responses", "n_records",
                                                  "n_empty")


def pair_summary_stream(spark, folder):
    _prep(spark)
    t = read_tables(spark, folder, "flights", "airports", "airlines")
    store = TableStore(spark, WS.fresh(spark, "pair-summary"))
    q = ST.pair_summary_stream(spark, landed_glob(folder, "flight_delays"), t["flights"], t["airports"],
                               t["airlines"], store, store.root + "/_checkpoint", base_path=folder)
    q.awaitTermination()
    return (store.read("pair_summary")
            .select("airport", "airport_name", "airline", "airline_name", "nb_vols", "avg_delay")
            .orderBy(F.desc("avg_delay"), "airport", "airline"))


def scan_raw_delays(spark, folder):
    return W.scan_raw_delays(read_table(_prep(spark), folder, "delays_raw"))


def scan_raw_lookups(spark, folder):
    _prep(spark)
    return W.scan_raw_lookups(read_table(spark, folder, "airports_raw"), read_table(spark, folder, "airlines_raw"))


def store_roundtrip(spark, folder):
    _prep(spark)
    names = (*S.RAW_TABLES, *WAREHOUSE)
    store = TableStore(spark, WS.fresh(spark, "roundtrip"))
    store.write(read_tables(spark, folder, *names))
    parts = [store.read(n).agg(F.count("*").cast("long").alias("n_rows"))
             .select(F.lit(n).alias("table_name"), "n_rows") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- warehouse -----------------------------------------------------------------

def _prepared(spark, folder):
    return W.prepare_delays(read_table(_prep(spark), folder, "delays_raw"))


def normalize_delays(spark, folder):
    return W.normalize_delays(read_table(_prep(spark), folder, "delays_raw"))


def validate_records(spark, folder):
    prepared = WS.materialize(_prepared(spark, folder))
    store = TableStore(spark, WS.fresh(spark, "validate"))
    store.write({"quarantine": W.quarantine(prepared)})
    return prepared.select("flight_iata", "dep_time_utc", "outcome", "reason")


def quarantine_summary(spark, folder):
    """Rejected raw delay and lookup records per source and reason."""
    t = read_tables(_prep(spark), folder, "delays_raw", "airports_raw", "airlines_raw")
    return W.quarantine_summary(W.prepare_delays(t["delays_raw"]), t["airports_raw"], t["airlines_raw"])


def resolve_keys(spark, folder):
    t = _warehouse(spark, folder)
    return W.resolve_keys(_prepared(spark, folder), t["airports"], t["airlines"], t["flights"])


def upsert_airports(spark, folder):
    return W.upsert_airports(read_table(_prep(spark), folder, "airports"),
                             read_table(spark, folder, "airports_raw"), _prepared(spark, folder))


def upsert_airlines(spark, folder):
    return W.upsert_airlines(read_table(_prep(spark), folder, "airlines"),
                             read_table(spark, folder, "airlines_raw"), _prepared(spark, folder))


def infer_dimension_members(spark, folder):
    return W.infer_dimension_members(_prepared(spark, folder))


def _new_dimensions(spark, folder, prepared):
    t = read_tables(spark, folder, "airports", "airlines", "airports_raw", "airlines_raw")
    ap = WS.materialize(W.upsert_airports(t["airports"], t["airports_raw"], prepared))
    al = WS.materialize(W.upsert_airlines(t["airlines"], t["airlines_raw"], prepared))
    return ap, al


def build_flights(spark, folder):
    prepared = L.prepare(read_table(_prep(spark), folder, "delays_raw"))
    ap, al = _new_dimensions(spark, folder, prepared)
    fl = W.build_flights(read_table(spark, folder, "flights"), ap, al, prepared)
    return W.build_flights_view(fl, ap, al)


def upsert_flight_delays(spark, folder):
    prepared = L.prepare(read_table(_prep(spark), folder, "delays_raw"))
    ap, al = _new_dimensions(spark, folder, prepared)
    fl = WS.materialize(W.build_flights(read_table(spark, folder, "flights"), ap, al, prepared))
    fd = W.upsert_flight_delays(read_table(spark, folder, "flight_delays"), fl, ap, prepared)
    return W.facts_with_codes(fd, fl, ap, al)


def load_warehouse(spark, folder):
    _prep(spark)
    raw = read_tables(spark, folder, "delays_raw", "airports_raw", "airlines_raw")
    store = _seeded_store(spark, folder, "load", warehouse=WAREHOUSE)
    return L.load_warehouse(store, raw["delays_raw"], raw["airports_raw"], raw["airlines_raw"])


def rebuild_warehouse(spark, folder):
    _prep(spark)
    raw = read_tables(spark, folder, "delays_raw", "airports_raw", "airlines_raw")
    store = TableStore(spark, WS.fresh(spark, "rebuild"))
    return L.load_warehouse(store, raw["delays_raw"], raw["airports_raw"], raw["airlines_raw"])


def assign_keys(spark, folder):
    return W.assign_keys(read_table(_prep(spark), folder, "airports"))


def audit_constraints(spark, folder):
    t = _warehouse(spark, folder)
    return W.audit_constraints(t["airports"], t["airlines"], t["flights"], t["flight_delays"])


def load_counts(spark, folder):
    _prep(spark)
    t = read_tables(spark, folder, "delays_raw", "airports_raw", "airlines_raw")
    return W.load_counts(W.prepare_delays(t["delays_raw"]), t["airports_raw"], t["airlines_raw"])


def duplicate_flight_keys(spark, folder):
    t = _warehouse(spark, folder)
    return W.duplicate_flight_keys(t["flights"], t["flight_delays"])


def merge_duplicate_flights(spark, folder):
    """Mend a warehouse that holds flights repeatedly; returns its facts as published."""
    _prep(spark)
    store = _seeded_store(spark, folder, "merge-flights", warehouse=WAREHOUSE)
    repair.merge_duplicate_flights(store)
    return store.read("flight_delays").select(*S.FLIGHT_DELAYS.fieldNames())


def unify_member_codes(spark, folder):
    """Mend a warehouse that spells codes in several ways; returns its facts with the members they belong to."""
    _prep(spark)
    store = _seeded_store(spark, folder, "unify-codes", warehouse=WAREHOUSE)
    repair.unify_member_codes(store)
    named = lambda table, key, name: store.read(table).select(F.col(S.ALL_TABLES[table][0].name).alias(key), F.col("iata_code").alias(name), F.col("name").alias(f"{name}_name"))
    flights = (store.read("flights").join(named("airlines", "airline_id", "airline"), "airline_id", "left")
               .join(named("airports", "dep_airport_id", "dep_airport"), "dep_airport_id", "left")
               .join(named("airports", "arr_airport_id", "arr_airport"), "arr_airport_id", "left"))
    return store.read("flight_delays").join(flights, "flight_id", "left").select(
        "delay_id", "flight_id", "airline", "airline_name", "dep_airport", "dep_airport_name", "arr_airport")


def reconcile_warehouse(spark, folder):
    """Every departure of the warehouse and of the raw documents, and how the two compare."""
    t = _warehouse(spark, folder)
    return repair.reconcile_warehouse(read_table(spark, folder, "delays_raw"), t)


# --- reports ----------------------------------------------------------------------

def pair_summary(spark, folder):
    return _pairs(spark, folder)


def label_pairs(spark, folder):
    return P.label_pairs(_pairs(spark, folder))


def search_airlines(spark, folder):
    return P.search_airlines(P.label_pairs(_pairs(spark, folder)), AIRLINE_SEARCH)


def filter_pairs(spark, folder):
    return _report_pairs(spark, folder)


def kpis(spark, folder):
    return P.kpis(_default_pairs(spark, folder))


def delay_by_airport(spark, folder):
    return P.delay_by_airport(_default_pairs(spark, folder))


def delay_by_airline(spark, folder):
    return P.delay_by_airline(_default_pairs(spark, folder))


def delay_matrix(spark, folder):
    return P.delay_matrix(_default_pairs(spark, folder))


def worst_pairs(spark, folder):
    return P.worst_pairs(_default_pairs(spark, folder), TOP_K)


def rank_airports(spark, folder):
    return P.rank_airports(_default_pairs(spark, folder))


def rank_airlines(spark, folder):
    return P.rank_airlines(_default_pairs(spark, folder))


def delay_detail(spark, folder):
    return _detail(spark, folder)


def filter_detail(spark, folder):
    return P.filter_detail(_detail(spark, folder), _report_pairs(spark, folder))


def delay_by_hour(spark, folder):
    t = _warehouse(spark, folder)
    return P.hourly_profile(t["flight_delays"], t["flights"], t["airports"], t["airlines"],
                            _report_pairs(spark, folder))


def filter_options(spark, folder):
    return P.filter_options(_pairs(spark, folder))


def delay_bounds(spark, folder):
    return P.delay_bounds(_pairs(spark, folder))


def delay_report(spark, folder):
    t = _warehouse(spark, folder)
    return RP.delay_report(t["flight_delays"], t["flights"], t["airports"], t["airlines"],
                           WS.fresh(spark, "report"),
                           RP.Filters(search=REPORT_SEARCH, lo=REPORT_LO, hi=REPORT_HI, top_k=TOP_K))


# --- model ---------------------------------------------------------------------------

def _training_rows(spark, folder):
    t = _warehouse(spark, folder)
    return M.training_set(t["flight_delays"], t["flights"], t["airports"], t["airlines"])


def _model_path(spark, folder) -> str:
    """Where the model of these training rows and settings is saved: other rows or settings, another path."""
    rows = _training_rows(spark, folder)
    state = rows.agg(F.count("*").alias("n"), F.sum(F.xxhash64(*rows.columns).cast("decimal(20,0)")).alias("s")).first()
    settings = "-".join(map(str, (M.NUM_TREES, M.MAX_DEPTH, M.MIN_ROWS_PER_LEAF, M.SEED, M.TEST_SIZE, M.FIT_ROWS)))
    return f"{WS.root(spark)}/delay-models/{state.n}-{state.s}-{settings}"


def _saved_model(spark, folder) -> str:
    """The path of the saved model of these training rows, trained first if nobody has done so."""
    path = _model_path(spark, folder)
    if MS.latest_bundle(spark, path) is None:
        TR.train_and_save(spark, _warehouse(spark, folder), path)
    return path


def training_set(spark, folder):
    return _training_rows(spark, folder)


def split_training_set(spark, folder):
    return M.split_training_set(_training_rows(spark, folder)).select("delay_id", "is_test")


def encode_features(spark, folder):
    rows = _training_rows(spark, folder)
    return M.encode_features(rows)


def train_delay_model(spark, folder):
    return TR.train_and_save(spark, _warehouse(spark, folder), _model_path(spark, folder))


def backtest_delay_model(spark, folder):
    """Errors of the delay model month by month, each trained on what was known before."""
    t = _warehouse(spark, folder)
    return TR.backtest(M.dated_training_set(t["flight_delays"], t["flights"], t["airports"], t["airlines"]))


def save_load_model(spark, folder):
    path = _saved_model(spark, folder)
    loaded = MS.load_model(spark, path)
    if loaded is None:
        return spark.createDataFrame([], MS.METADATA)
    return loaded[1]


def prepare_scoring_input(spark, folder):
    return M.prepare_scoring_input(read_table(_prep(spark), folder, "score_requests"))


def predict_delays(spark, folder):
    path = _saved_model(spark, folder)
    model, meta = MS.load_model(spark, path)
    prepared = M.prepare_scoring_input(read_table(spark, folder, "score_requests"))
    return M.predict_delays(model, prepared, meta.first().features).select("request_id", "predicted_delay")


def score_delay_requests(spark, folder):
    path = _saved_model(spark, folder)
    return TR.score_requests(spark, read_table(spark, folder, "score_requests"), path,
                             WS.fresh(spark, "scores"))


def model_feature_importance(spark, folder):
    """How much each airline, airport and number counts in the saved delay model."""
    model, _ = MS.load_model(spark, _saved_model(spark, folder))
    return M.feature_importance(model)
