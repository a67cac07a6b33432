"""Mending repeated flights, comparing a warehouse with its raw documents, and the quota report, on made-up rows."""

import datetime as dt
import json


from flightlens import schemas as S
from flightlens.operators import repairs as RP
from flightlens.operators import responses as R
from flightlens.operators import warehouse as W
from flightlens.plans import repair
from flightlens.plans import runs
from flightlens.plans import workspace as WS
from flightlens.sources.store import TableStore
from flightlens.sources.tables import read_tables
from tests.helpers import as_naive, rows_of

DAY = dt.datetime(2026, 2, 1, 8, 0)


def fact(delay_id, flight_id, day, collected, status="landed", delay=5):
    t = DAY + dt.timedelta(days=day)
    return (delay_id, flight_id, status, t, None, None, None, delay, None, None, 60, collected and DAY + dt.timedelta(hours=collected))


def test_one_flight_per_route_and_one_fact_per_departure(spark):
    flights = [(10, "AF1", None, "1", 1, 2, 3), (11, "AF1", "X", "1", 1, 2, 3), (4, None, None, None, None, None, 3), (3, None, "Y", None, None, None, 3),
               (7, "", None, None, None, None, 3), (20, "BA5", None, "5", 1, 2, 3)]
    facts = [fact(1, 10, 0, 1), fact(2, 11, 0, 5, None, None), fact(3, 11, 1, None), fact(4, 10, 1, None), fact(5, 4, 0, 2), fact(6, 7, 0, 2), fact(7, 20, 40, 2), fact(8, 99, 0, 1)]
    store = TableStore(spark, WS.fresh(spark, "test-repair"))
    store.write({"flights": spark.createDataFrame(flights, S.FLIGHTS), "flight_delays": spark.createDataFrame(facts, S.FLIGHT_DELAYS)})
    before = store.tables()
    assert repair.merge_duplicate_flights(store)
    assert sorted(r.flight_id for r in store.read("flights").collect()) == [3, 7, 10, 20]
    assert next(r for r in store.read("flights").collect() if r.flight_id == 3).flight_icao == "Y"
    got = {r.delay_id: r for r in store.read("flight_delays").collect()}
    # The later observation wins whole, and the larger id where neither has a time.
    assert {i: r.flight_id for i, r in got.items()} == {2: 10, 4: 10, 5: 3, 6: 7, 7: 20, 8: 99}
    assert got[2].status is None and got[2].dep_delay is None
    assert W.duplicate_flight_keys(store.read("flights"), store.read("flight_delays")).count() == 0
    # Other dates were left alone, and a second run finds nothing to do.
    late = "2026-03-13"
    assert store.tables()["flight_delays"][late] == before["flight_delays"][late]
    version = store._latest()[0]
    assert not repair.merge_duplicate_flights(store) and store._latest()[0] == version


def test_merged_tables_follow_the_rules(spark, folder):
    kept = {}
    key = lambda f: (f["flight_iata"], f["dep_airport_id"], f["arr_airport_id"])
    flights = rows_of(folder, "flights")
    for f in flights:
        kept[key(f)] = min(f["flight_id"], kept.get(key(f), f["flight_id"]))
    target = {f["flight_id"]: kept[key(f)] for f in flights}
    best = {}
    order = lambda r: (r["collected_at"] is not None, r["collected_at"] or 0, r["delay_id"])
    for r in rows_of(folder, "flight_delays"):
        k = (target.get(r["flight_id"], r["flight_id"]), r["dep_time_utc"])
        if k not in best or order(r) > order(best[k]):
            best[k] = r
    want = {r["delay_id"]: (k[0], r["status"], r["dep_delay"], as_naive(r["dep_time_utc"])) for k, r in best.items()}
    got = runs.merge_duplicate_flights(spark, folder).collect()
    assert {r.delay_id: (r.flight_id, r.status, r.dep_delay, r.dep_time_utc) for r in got} == want and len(got) == len(want)


def test_every_outcome_of_a_comparison(spark):
    schema = "flight_iata string, dep_airport string, arr_airport string, " + ", ".join(f.simpleString().replace(":", " ") for f in S.FLIGHT_DELAYS if f.name not in ("delay_id", "flight_id"))
    row = lambda code, day, status="landed", delay=5, dep="CDG": (code, dep, "JFK", *fact(0, 0, day, 1, status, delay)[2:])
    raw = [row("AF1", 0), row("AF1", 1), row("AF1", 2), row(None, 0, None), row("AF1", 3, None), row("AF1", 5)]
    stored = [row("AF1", 0), row("AF1", 0), row("AF1", 1, "late", 6), row("AF1", 1), row("", 0, None), row("AF1", 3, "landed"), row("AF1", 4), row("AF1", 5, delay=None), row("AF1", 5)]
    got = {(r.flight_iata, r.dep_time_utc.day): (r.outcome, r.n_facts, r.differing) for r in
           RP.reconcile(spark.createDataFrame(raw, schema), spark.createDataFrame(stored, schema)).collect()}
    assert got == {("AF1", 1): ("equal", 2, []), ("AF1", 2): ("different", 2, ["dep_delay", "status"]), ("AF1", 3): ("missing", 0, []), (None, 1): ("equal", 1, []),
                   ("AF1", 4): ("different", 1, ["status"]), ("AF1", 5): ("unbacked", 1, []), ("AF1", 6): ("different", 2, ["dep_delay"])}


def test_calls_after_the_quota_ran_out(spark):
    quota = json.dumps({"error": {"code": "day_limit_exceeded", "message": "made up"}})
    error = json.dumps({"error": "made up"})
    ok = json.dumps({"response": []})
    at = lambda day, minute: DAY + dt.timedelta(days=day, minutes=minute)
    rows = [(1, at(0, 0), ok), (2, at(0, 5), quota), (2, at(0, 5), quota), (3, at(0, 5), ok), (4, at(0, 6), None), (5, at(0, 9), quota), (6, at(0, 9), quota),
            (9, at(0, 1), ok), (7, at(1, 0), error), (8, at(1, 1), "{broken"), (10, at(0, 7), error)]
    log = spark.createDataFrame([(s, "delays", "CDG", t, b) for s, t, b in rows], S.API_RESPONSES).repartition(3)
    got = R.quota_report(R.response_times(log)).orderBy("day").collect()
    # Seq 2 landed twice; 4, 5, 6 and 10 came after it, 3 at the same moment.
    assert [tuple(r) for r in got] == [(DAY.date(), 8, 4, 3, at(0, 5), 4), (at(1, 0).date(), 2, 1, 0, None, 0)]


def test_each_body_is_parsed_once_per_plan(spark):
    log = spark.createDataFrame([], S.API_RESPONSES)
    for job in (R.unwrap_responses, R.discover_airlines):
        plan = job(log)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.lower().count("parsejson(") == 1, job.__name__


def unified(rows, id_column):
    """Kept rows by id, and the kept id of every id, stated in plain Python."""
    groups = {}
    for r in sorted(rows, key=lambda r: (r["iata_code"] != r["iata_code"].strip().upper(), r[id_column])):
        groups.setdefault(r["iata_code"].strip().upper(), []).append(r)
    kept, target = {}, {}
    for code, members in groups.items():
        first = lambda c: next((m[c] for m in members if m[c] is not None), None)
        smallest = min(m[id_column] for m in members)
        kept[smallest] = (code, first("icao_code"), first("name"))
        target |= {m[id_column]: smallest for m in members}
    return kept, target


def test_each_code_is_one_member(spark, folder):
    store = TableStore(spark, WS.fresh(spark, "test-unify"))
    store.write(read_tables(spark, folder, *runs.WAREHOUSE))
    repair.unify_member_codes(store)
    airlines, airline_of = unified(rows_of(folder, "airlines"), "airline_id")
    airports, airport_of = unified(rows_of(folder, "airports"), "airport_id")
    stored = lambda table: {r[0]: tuple(r[1:4]) for r in store.read(table).collect()}
    assert stored("airlines") == airlines and stored("airports") == airports
    # Flights that agree once they refer to the members kept are one flight, and so are their departures.
    flights, flight_of, key_of = {}, {}, {}
    for f in sorted(rows_of(folder, "flights"), key=lambda f: f["flight_id"]):
        ends = tuple(airport_of.get(f[c], f[c]) for c in ("dep_airport_id", "arr_airport_id"))
        flight_of[f["flight_id"]] = key_of.setdefault((f["flight_iata"], *ends), f["flight_id"])
        flights.setdefault(flight_of[f["flight_id"]], (airline_of.get(f["airline_id"], f["airline_id"]), *ends))
    assert {r.flight_id: (r.airline_id, r.dep_airport_id, r.arr_airport_id) for r in store.read("flights").collect()} == flights
    best = {}
    for r in rows_of(folder, "flight_delays"):
        k = (flight_of.get(r["flight_id"], r["flight_id"]), r["dep_time_utc"])
        best[k] = max(best.get(k, (False, 0, 0)), (r["collected_at"] is not None, r["collected_at"] or 0, r["delay_id"]))
    assert sorted((r.delay_id, r.flight_id) for r in store.read("flight_delays").collect()) == sorted((b[2], k[0]) for k, b in best.items())
    version = store._latest()[0]
    assert not repair.unify_member_codes(store) and store._latest()[0] == version


def test_spellings_of_a_code(spark):
    # Made up: three spellings of one airline, an airline with an unclean code only, and one without any code.
    airlines = [(5, "AF", None, "Clean"), (3, " af\t", "", "Padded"), (2, "af", "AFR", None), (9, "ba ", None, None), (10, None, "X", None), (11, None, None, "Y")]
    store = TableStore(spark, WS.fresh(spark, "test-spellings"))
    flights = [(1, "AF1", None, None, 5, 1, 2), (2, "AF2", None, None, None, 1, 2), (3, "AF3", None, None, 77, 1, 2), (4, "AF1", None, None, 3, 1, 2)]
    store.write({"airlines": spark.createDataFrame(airlines, S.AIRLINES), "flights": spark.createDataFrame(flights, S.FLIGHTS),
                 "flight_delays": spark.createDataFrame([fact(1, 1, 0, 1), fact(2, 4, 0, 2), fact(3, 2, 0, 1)], S.FLIGHT_DELAYS)})
    assert repair.unify_member_codes(store)
    assert sorted(tuple(r[:4]) for r in store.read("airlines").collect()) == [(2, "AF", "AFR", "Clean"), (9, "BA", None, None), (10, None, "X", None), (11, None, None, "Y")]
    assert {r.flight_id: r.airline_id for r in store.read("flights").collect()} == {1: 2, 2: None, 3: 77}
    assert {r.delay_id: r.flight_id for r in store.read("flight_delays").collect()} == {2: 1, 3: 2}
    assert not repair.unify_member_codes(store)
