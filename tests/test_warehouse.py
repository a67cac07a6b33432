"""Warehouse load rules against plain-Python statements, plus load properties."""

import json

import pytest
from pyspark.sql import functions as F

from flightlens import schemas as S
from flightlens.functions import variants as V
from flightlens.operators import warehouse as W
from flightlens.sources.tables import read_table, read_tables
from tests import brute
from tests.helpers import as_naive, rows_of

WAREHOUSE = ("flight_delays", "flights", "airports", "airlines")


def test_normalize_delays(spark, folder):
    got = {(r.flight_iata, r.dep_time_utc): r for r in
           W.normalize_delays(read_table(spark, folder, "delays_raw")).collect()}
    for r in rows_of(folder, "delays_raw"):
        n = brute.normalize(json.loads(r["payload"]))
        g = got[(r["flight_iata"], r["dep_time_utc"])]
        for f in ("dep_delay", "arr_delay", "total_delay", "duration"):
            v = n[f]
            if v is not None and not (-2 ** 63 <= v < 2 ** 63):
                v = None
            assert getattr(g, f) == v, (f, r["payload"])
        for f in ("dep_time_parsed", "dep_estimated_utc", "arr_time_utc", "arr_estimated_utc"):
            assert as_naive(getattr(g, f)) == n[f], (f, r["payload"])


def test_validate_records(spark, folder):
    got = {(r.flight_iata, r.dep_time_utc): (r.outcome, r.reason) for r in
           W.validate_records(read_table(spark, folder, "delays_raw")).collect()}
    for r in rows_of(folder, "delays_raw"):
        outcome, reason = got[(r["flight_iata"], r["dep_time_utc"])]
        assert outcome == brute.validate(json.loads(r["payload"])), r["payload"]
        assert (reason is None) == (outcome == "ok")


@pytest.mark.parametrize("value,expected", [
    ('12', 12), ('"12"', 12), ("5", 5), ("null", None), ('"abc"', None), ("12.7", 12), ("-12.7", -12),
    ("true", 1), ('" 12 "', 12), ('"12.7"', None), ("0", 0), ('""', None), ('"1_000"', None)])
def test_lenient_integers(spark, value, expected):
    from flightlens.functions import variants as V
    df = spark.createDataFrame([(value,)], "v string")
    got = df.select(V.to_bigint(V.lenient_int_wide(F.parse_json("v"))).alias("x")).first().x
    assert got == expected


@pytest.mark.parametrize("value", ["1" + "0" * 40, '"-1' + "0" * 40 + '"', "1e40", "3000000000"])
def test_integers_of_any_length_show_as_overflow(spark, value):
    from flightlens.functions import variants as V
    df = spark.createDataFrame([(value,)], "v string")
    assert df.select(V.outside_int32(V.lenient_int_wide(F.parse_json("v"))).alias("x")).first().x


def test_fields_are_taken_from_objects_only(spark):
    texts = ['{"a": 1, "c": {"a": 2}}', '{"b": "x", "a": null}', '[{"a": 1}]', '7', None]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string").select("i", V.fields(F.try_parse_json("t"), ["a", "b"]).alias("f"))
    found = df.select("i", F.to_json("f.a"), F.to_json("f.b"), F.is_variant_null("f.a")).orderBy("i").collect()
    assert [tuple(r)[1:] for r in found] == [("1", None, False), ("null", '"x"', True)] + 3 * [(None, None, False)]


def test_delay_spelling_precedence(spark):
    # Made-up delay documents for the test: 0 stays 0, null falls back, junk gives NULL.
    rows = []
    for i, dep in enumerate(["0", "null", '"abc"']):
        payload = '{"dep_time_utc":"2026-01-01 10:00","dep_delay":%s,"dep_delayed":7}' % dep
        rows.append((f"X{i}", "2026-01-01 10:00", payload, None))
    df = spark.createDataFrame(rows, S.FEED_RAW)
    got = {r.flight_iata: r.dep_delay for r in W.normalize_delays(df).collect()}
    assert got == {"X0": 0, "X1": 7, "X2": None}


def _facts_key(r):
    return (r.flight_iata, r.dep_airport, r.arr_airport, as_naive(r.dep_time_utc))


def test_upsert_airports_latest_non_null(spark):
    cur = spark.createDataFrame([(1, "CDG", "LFPG", "Paris")], S.AIRPORTS)
    raw = spark.createDataFrame([], S.LOOKUP_RAW)
    # Made-up delay document for the test: it names CDG with no ICAO code.
    payload = ('{"dep_iata":"CDG","dep_icao":null,"arr_iata":"lhr","arr_icao":"","airline_iata":"AF",'
               '"dep_time_utc":"2026-01-01 10:00"}')
    d = spark.createDataFrame([("AF1", "2026-01-01 10:00", payload, None)], S.FEED_RAW)
    out = {r.iata_code: r for r in W.upsert_airports(cur, raw, W.prepare_delays(d)).collect()}
    assert (out["CDG"].airport_id, out["CDG"].icao_code, out["CDG"].name) == (1, "LFPG", "Paris")
    assert out["lhr"].icao_code == "" and out["lhr"].name is None


def test_first_record_fixes_flight(spark):
    ap = spark.createDataFrame([], S.AIRPORTS)
    al = spark.createDataFrame([], S.AIRLINES)
    docs = [("AF1", "2026-01-01 10:00", '{"flight_icao":null,"dep_iata":"CDG","dep_time_utc":"2026-01-01 10:00"}',
             (None, __import__("datetime").datetime(2026, 1, 1), "feed_delays")),
            ("AF1", "2026-01-02 10:00", '{"flight_icao":"AFR1","dep_iata":"CDG","dep_time_utc":"2026-01-02 10:00"}',
             (None, __import__("datetime").datetime(2026, 1, 2), "feed_delays"))]
    d = W.prepare_delays(spark.createDataFrame(docs, S.FEED_RAW))
    ap = W.upsert_airports(ap, spark.createDataFrame([], S.LOOKUP_RAW), d)
    fl = W.build_flights(spark.createDataFrame([], S.FLIGHTS), ap, al, d).collect()
    assert len(fl) == 1 and fl[0].flight_icao is None


def test_load_counts_one_row(spark, folder):
    t = read_tables(spark, folder, "delays_raw", "airports_raw", "airlines_raw")
    c = W.load_counts(W.prepare_delays(t["delays_raw"]), t["airports_raw"], t["airlines_raw"]).collect()
    assert len(c) == 1
    outcomes = [brute.validate(json.loads(r["payload"])) for r in rows_of(folder, "delays_raw")]
    assert c[0].n_delays == outcomes.count("ok")
    ap = sum(1 for r in rows_of(folder, "airports_raw") if r["iata_code"])
    assert c[0].n_airports == ap
    assert c[0].n_errors == outcomes.count("rejected")


@pytest.mark.parametrize("kind", ["airport", "airline"])
def test_upsert_dimension_matches_rule(spark, folder, kind):
    table = kind + "s"
    t = read_tables(spark, folder, table, table + "_raw", "delays_raw")
    got = W.upsert_dimension(kind, t[table], t[table + "_raw"], W.prepare_delays(t["delays_raw"])).collect()
    want = brute.upsert_dimension(rows_of(folder, table), rows_of(folder, table + "_raw"),
                                  rows_of(folder, "delays_raw"), kind)
    assert {r.iata_code: (r.icao_code, r.name) for r in got} == want
    assert len(got) == len(want)
    id_col = kind + "_id"
    old = {r["iata_code"]: r[id_col] for r in rows_of(folder, table)}
    for r in got:
        if r.iata_code in old:
            assert getattr(r, id_col) == old[r.iata_code]
    assert len({getattr(r, id_col) for r in got}) == len(got)


def test_quarantine_summary_counts_rejects(spark, folder):
    t = read_tables(spark, folder, "delays_raw", "airports_raw", "airlines_raw")
    got = W.quarantine_summary(W.prepare_delays(t["delays_raw"]), t["airports_raw"], t["airlines_raw"]).collect()
    rejected = sum(1 for r in rows_of(folder, "delays_raw") if brute.validate(json.loads(r["payload"])) == "rejected")
    assert sum(r.n_records for r in got if r.source == "delays_raw") == rejected
    assert all(r.reason for r in got)
