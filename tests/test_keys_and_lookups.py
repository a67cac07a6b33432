"""Lineage, lookup planning, raw scans, key resolution and constraint audits against rules in plain Python."""

import json
from collections import Counter

from flightlens import schemas as S
from flightlens.operators import responses as R
from flightlens.operators import warehouse as W
from flightlens.plans import runs
from tests.helpers import rows_of


def test_error_counts_and_lineage(spark):
    # Made up for the test: a quota error landed twice, a server error and one good response.
    quota = (1, "delays", "AAA", None, '{"error": {"code": "month_limit_exceeded"}}')
    log = spark.createDataFrame([quota, quota, (2, "delays", "AAA", None, '{"message": "down"}'),
                                 (3, "delays", "BBB", None, '{"response": [{"x": 1}, 5]}'),
                                 (4, "airports", "CCC", None, '{"response": {"y": 2}}')], S.API_RESPONSES)
    assert sorted(map(tuple, R.error_counts(R.parse_records(log)).collect())) == [("airports", 1, 0, 0), ("delays", 3, 2, 1)]
    got = sorted((r.seq, r.pos, json.loads(r.record), r.meta.airport, r.meta.source) for r in R.stamp_lineage(log).collect())
    assert got == [(3, 0, {"x": 1}, "BBB", "feed_delays"), (4, 0, {"y": 2}, None, "lookup_airports")]


def test_missing_airlines_and_refresh_plan(spark, folder):
    known = {r["iata_code"] for r in rows_of(folder, "airlines_raw")}
    seen = {r.code for r in runs.discover_airlines(spark, folder).collect()}
    missing = [r.code for r in runs.missing_airlines(spark, folder).collect()]
    assert missing == sorted(seen - known)
    stale = {r.hub_code for r in runs.stale_airports(spark, folder).collect()}
    plan = [tuple(r) for r in runs.lookup_refresh_plan(spark, folder).collect()]
    assert sorted(plan) == sorted([("airport", c) for c in stale] + [("airline", c) for c in missing])


def test_raw_scans_keep_every_document(spark, folder):
    def text(v):
        return v if isinstance(v, str) or v is None else json.dumps(v)
    want = Counter((r["flight_iata"], r["dep_time_utc"], text(json.loads(r["payload"]).get("dep_iata")))
                   for r in rows_of(folder, "delays_raw"))
    assert Counter((r.flight_iata, r.dep_time_utc, r.dep_iata) for r in runs.scan_raw_delays(spark, folder).collect()) == want
    want = Counter()
    for kind in ("airport", "airline"):
        for r in rows_of(folder, kind + "s_raw"):
            name = json.loads(r["payload"]).get("name")
            want[kind, r["iata_code"], name if isinstance(name, str) else None] += 1
    assert Counter((r.kind, r.iata_code, r.name) for r in runs.scan_raw_lookups(spark, folder).collect()) == want


def test_members_and_keys_of_delay_records(spark, folder):
    outcome = {(r.flight_iata, r.dep_time_utc): r.outcome for r in runs.validate_records(spark, folder).collect()}
    ids = {r["iata_code"]: r["airport_id"] for r in rows_of(folder, "airports")}
    members, departures = set(), Counter()
    for r in rows_of(folder, "delays_raw"):
        if outcome[r["flight_iata"], r["dep_time_utc"]] == "rejected":
            continue
        p = json.loads(r["payload"])
        code = {f: p[f] if isinstance(p.get(f), str) and p[f] else None for f in ("dep_iata", "arr_iata", "airline_iata")}
        members |= {("airline" if f == "airline_iata" else "airport", c) for f, c in code.items() if c}
        departures[r["flight_iata"], r["dep_time_utc"], ids.get(code["dep_iata"]), ids.get(code["arr_iata"])] += 1
    assert {tuple(r) for r in runs.infer_dimension_members(spark, folder).collect()} == members
    got = Counter((r.flight_iata, r.dep_time_utc, r.dep_airport_id, r.arr_airport_id)
                  for r in runs.resolve_keys(spark, folder).collect())
    assert got == departures


def test_audits_find_breaches(spark):
    airports = spark.createDataFrame([(1, "AAA", None, None), (1, "BBB", None, None), (2, None, None, None)], S.AIRPORTS)
    airlines = spark.createDataFrame([(1, "AA", None, None), (2, "AA", None, None)], S.AIRLINES)
    flights = spark.createDataFrame([(1, "F1", None, None, 9, 1, None), (2, "F1", None, None, 1, 1, None), (3, "F2", None, None, None, 7, 8)], S.FLIGHTS)
    fact = lambda i, flight: (i, flight, None, None, None, None, None, None, None, None, None, None)
    facts = spark.createDataFrame([fact(1, 1), fact(1, 2), fact(2, 5), fact(3, None)], S.FLIGHT_DELAYS)
    found = {(r.table_name, r.rule): r.violations for r in W.audit_constraints(airports, airlines, flights, facts).collect() if r.violations}
    assert found == {("airports", "pk"): 2, ("airports", "not_null_iata"): 1, ("airlines", "unique_iata"): 2,
                     ("flights", "fk_airline"): 1, ("flights", "fk_dep_airport"): 1, ("flights", "fk_arr_airport"): 1,
                     ("flight_delays", "pk"): 2, ("flight_delays", "not_null_flight_id"): 1, ("flight_delays", "fk_flight"): 1}
    assert [tuple(r) for r in W.duplicate_flight_keys(flights, facts).collect()] == [("F1", 1, None, 2, 2)]
