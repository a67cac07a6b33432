"""Report operators: the six-fact example, and SQL statements run in DuckDB on the landed tables."""

import math
import os

import duckdb
import pytest

from flightlens import schemas as S
from flightlens.operators import report_sql as Q
from flightlens.operators import reports as P
from flightlens.plans import report as RP
from flightlens.plans import workspace as WS
from flightlens.sources.tables import read_tables

WAREHOUSE = ("flight_delays", "flights", "airports", "airlines")


@pytest.fixture(scope="module")
def six(spark):
    """Six facts over two named airports and two named airlines."""
    import datetime as dt
    airports = spark.createDataFrame([(1, "CDG", "LFPG", "Paris CDG"), (2, "LHR", "EGLL", "London LHR")], S.AIRPORTS)
    airlines = spark.createDataFrame([(10, "AF", "AFR", "Air France"), (20, "BA", "BAW", "British Airways")],
                                     S.AIRLINES)
    flights = spark.createDataFrame([(100, "AF1", None, "1", 10, 1, 2), (200, "BA1", None, "1", 20, 1, 2),
                                     (300, "AF2", None, "2", 10, 2, 1), (400, "BA2", None, "2", 20, 2, 1)],
                                    S.FLIGHTS)
    facts = [(100, 8, 10), (100, 8, 20), (100, 9, 30), (200, 9, 60), (300, 8, 100), (400, 10, 40)]
    rows = [(i, f, "landed", dt.datetime(2026, 1, 5 + i, h, 0), None, None, None, None, None, d, 60,
             dt.datetime(2026, 1, 5 + i, h, 30)) for i, (f, h, d) in enumerate(facts)]
    fd = spark.createDataFrame(rows, S.FLIGHT_DELAYS)
    return fd, flights, airports, airlines


def test_six_fact_example(spark, six):
    pairs = P.pair_summary(*six)
    got = [(r.airport, r.airline, r.nb_vols, r.avg_delay) for r in pairs.collect()]
    assert got == [("LHR", "AF", 1, 100.0), ("CDG", "BA", 1, 60.0), ("LHR", "BA", 1, 40.0), ("CDG", "AF", 3, 20.0)]
    dp = P.default_pairs(pairs)
    k = P.kpis(dp).first()
    assert (k.n_airports, k.n_airlines, k.n_departures, k.mean_delay) == (2, 2, 6, 55.0)
    assert {r.airport: (r.avg_delay, r.nb_vols) for r in P.delay_by_airport(dp).collect()} == \
        {"CDG": (40.0, 4), "LHR": (70.0, 2)}
    assert {r.airline: (r.avg_delay, r.nb_vols) for r in P.delay_by_airline(dp).collect()} == \
        {"AF": (60.0, 4), "BA": (50.0, 2)}
    fp = P.filter_pairs(P.label_pairs(pairs), lo=50, hi=100)
    assert {(r.airport, r.airline) for r in fp.collect()} == {("LHR", "AF"), ("CDG", "BA")}
    detail = P.filter_detail(P.delay_detail(*six), fp)
    assert detail.count() == 6
    hours = {r.dep_hour: r.delay for r in P.delay_by_hour(detail).collect()}
    assert math.isclose(hours[8], 130 / 3) and hours[9] == 45.0 and hours[10] == 40.0
    fast = {r.dep_hour: r.delay for r in P.hourly_profile(*six, fp).collect()}
    assert fast.keys() == hours.keys() and all(math.isclose(fast[h], hours[h]) for h in hours)


def test_empty_selection_gives_zero_kpis(spark, six):
    fp = P.filter_pairs(P.label_pairs(P.pair_summary(*six)), airports=[])
    assert fp.count() == 0
    k = P.kpis(fp).first()
    assert (k.n_airports, k.n_airlines, k.n_departures, k.mean_delay) == (0, 0, 0, 0.0)


def test_matrix_keeps_absent_pairs_null(spark, six):
    pairs = P.pair_summary(*six)
    fp = P.filter_pairs(P.label_pairs(pairs), lo=50, hi=100)
    grid = {(r.airport, r.airline): r.avg_delay for r in P.delay_matrix(fp).collect()}
    assert grid == {("LHR", "AF"): 100.0, ("LHR", "BA"): None, ("CDG", "AF"): None, ("CDG", "BA"): 60.0}


def test_report_job_writes_panels(spark, six):
    out = WS.fresh(spark, "test-report")
    fp = RP.delay_report(*six, out, RP.Filters(lo=50, hi=100))
    assert fp.count() == 2
    for panel in ("kpis", "delay_by_airport", "delay_by_airline", "delay_matrix", "worst_pairs",
                  "rank_airports", "rank_airlines", "delay_by_hour"):
        assert spark.read.parquet(f"{out}/{panel}").count() >= 1


def _canon(rows):
    def norm(v):
        if isinstance(v, float):
            return round(v, 6)
        if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
            return v.replace(tzinfo=None)
        return v
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


CASES = [
    ("pair_summary", Q.PAIR_SUMMARY_SQL, lambda t: P.pair_summary(*t)),
    ("label_pairs", Q.LABEL_PAIRS_SQL, lambda t: P.label_pairs(P.pair_summary(*t))),
    ("search_airlines", Q.SEARCH_AIRLINES_SQL, lambda t: P.search_airlines(P.label_pairs(P.pair_summary(*t)), "air")),
    ("filter_pairs", Q.FILTER_PAIRS_SQL, lambda t: P.filter_pairs(P.label_pairs(P.pair_summary(*t)), lo=20, hi=60)),
    ("kpis", Q.KPIS_SQL, lambda t: P.kpis(P.default_pairs(P.pair_summary(*t)))),
    ("delay_by_airport", Q.DELAY_BY_AIRPORT_SQL, lambda t: P.delay_by_airport(P.default_pairs(P.pair_summary(*t)))),
    ("delay_by_airline", Q.DELAY_BY_AIRLINE_SQL, lambda t: P.delay_by_airline(P.default_pairs(P.pair_summary(*t)))),
    ("rank_airports", Q.RANK_AIRPORTS_SQL, lambda t: P.rank_airports(P.default_pairs(P.pair_summary(*t)))),
    ("rank_airlines", Q.RANK_AIRLINES_SQL, lambda t: P.rank_airlines(P.default_pairs(P.pair_summary(*t)))),
    ("delay_matrix", Q.DELAY_MATRIX_SQL, lambda t: P.delay_matrix(P.default_pairs(P.pair_summary(*t)))),
    ("worst_pairs", Q.WORST_PAIRS_SQL, lambda t: P.worst_pairs(P.default_pairs(P.pair_summary(*t)), 10)),
    ("delay_detail", Q.DELAY_DETAIL_SQL, lambda t: P.delay_detail(*t)),
    ("filter_detail", Q.FILTER_DETAIL_SQL,
     lambda t: P.filter_detail(P.delay_detail(*t), P.filter_pairs(P.label_pairs(P.pair_summary(*t)), lo=20, hi=60))),
    ("delay_by_hour", Q.DELAY_BY_HOUR_SQL,
     lambda t: P.delay_by_hour(P.filter_detail(P.delay_detail(*t),
                                               P.filter_pairs(P.label_pairs(P.pair_summary(*t)), lo=20, hi=60)))),
    ("hourly_profile", Q.DELAY_BY_HOUR_SQL,
     lambda t: P.hourly_profile(*t, P.filter_pairs(P.label_pairs(P.pair_summary(*t)), lo=20, hi=60))),
    ("filter_options", Q.FILTER_OPTIONS_SQL, lambda t: P.filter_options(P.pair_summary(*t))),
    ("delay_bounds", Q.DELAY_BOUNDS_SQL, lambda t: P.delay_bounds(P.pair_summary(*t))),
]


@pytest.mark.parametrize("name,sql,build", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_statement(spark, folder, name, sql, build):
    t = read_tables(spark, folder, *WAREHOUSE)
    got = build((t["flight_delays"], t["flights"], t["airports"], t["airlines"])).collect()
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for n in WAREHOUSE:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{os.path.join(folder, n)}.parquet')")
    assert _canon(got) == _canon(con.sql(sql).fetchall())


@pytest.fixture(scope="module")
def summary(spark):
    """A made-up pair summary with ties, and with an airport that has no name."""
    return spark.createDataFrame(
        [("CDG", "Paris CDG", "AF", "Air France", 3, 20.0), ("CDG", "Paris CDG", "BA", "British Airways", 1, 60.0),
         ("LHR", "London LHR", "AF", "Air France", 2, 60.0), ("XXX", None, "U2", "easyJet", 4, 90.0),
         ("AMS", "Schiphol", "BA", "British Airways", 5, 40.0)],
        "airport string, airport_name string, airline string, airline_name string, nb_vols long, avg_delay double")


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_labels_search_and_bounds(summary):
    labelled = P.label_pairs(summary)
    assert labelled.columns == ["airport", "airline", "airport_label", "airline_label", "nb_vols", "avg_delay"]
    assert set(_rows(labelled)) == {
        ("CDG", "AF", "Paris CDG (CDG)", "Air France (AF)", 3, 20.0),
        ("CDG", "BA", "Paris CDG (CDG)", "British Airways (BA)", 1, 60.0),
        ("LHR", "AF", "London LHR (LHR)", "Air France (AF)", 2, 60.0),
        ("XXX", "U2", None, "easyJet (U2)", 4, 90.0),
        ("AMS", "BA", "Schiphol (AMS)", "British Airways (BA)", 5, 40.0)}
    assert sorted(_rows(P.search_airlines(labelled, "AIR"))) == [("Air France (AF)",), ("British Airways (BA)",)]
    assert _rows(P.search_airlines(labelled, "(u2)")) == [("easyJet (U2)",)]
    assert len(_rows(P.search_airlines(labelled))) == 3 and _rows(P.search_airlines(labelled, "%")) == []
    assert _rows(P.delay_bounds(summary)) == [(20.0, 90.0)]
    assert _rows(P.delay_bounds(summary.limit(0))) == [(None, None)]


def test_filter_options(summary):
    assert sorted(_rows(P.filter_options(summary))) == [
        ("airline_code", "AF"), ("airline_code", "BA"), ("airline_code", "U2"),
        ("airline_label", "Air France (AF)"), ("airline_label", "British Airways (BA)"), ("airline_label", "easyJet (U2)"),
        ("airport_code", "AMS"), ("airport_code", "CDG"), ("airport_code", "LHR"), ("airport_code", "XXX"),
        ("airport_label", "London LHR (LHR)"), ("airport_label", "Paris CDG (CDG)"), ("airport_label", "Schiphol (AMS)")]


def test_rankings_break_ties_by_code(summary):
    pairs = P.default_pairs(summary)  # leaves out the airport without a name
    assert _rows(P.worst_pairs(pairs, 3)) == [(1, "CDG", "BA", 1, 60.0), (2, "LHR", "AF", 2, 60.0), (3, "AMS", "BA", 5, 40.0)]
    assert _rows(P.rank_airports(pairs).orderBy("rank")) == [(1, "LHR", 60.0, 2), (2, "AMS", 40.0, 5), (3, "CDG", 40.0, 4)]
    assert _rows(P.rank_airlines(pairs).orderBy("rank")) == [(1, "BA", 50.0, 6), (2, "AF", 40.0, 5)]
