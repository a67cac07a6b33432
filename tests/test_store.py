"""The versioned store: round trips, empty absent tables, whole-version reads."""

import datetime as dt

from pyspark.sql import functions as F

from flightlens import schemas as S
from flightlens.plans import workspace as WS
from flightlens.sources.store import TableStore
from flightlens.sources.tables import read_tables


def test_round_trip_and_absent_tables(spark, folder):
    names = (*S.RAW_TABLES, "airports", "airlines", "flights", "flight_delays")
    t = read_tables(spark, folder, *names)
    store = TableStore(spark, WS.fresh(spark, "test-store"))
    assert store.read("flights").count() == 0
    assert store.read("flights").schema == S.FLIGHTS
    store.write(t)
    for n in names:
        cols = S.ALL_TABLES[n].fieldNames()
        a = sorted(map(repr, t[n].collect()))
        b = sorted(map(repr, store.read(n).select(*cols).collect()))
        assert a == b, n


def test_new_version_replaces_whole_table(spark):
    store = TableStore(spark, WS.fresh(spark, "test-versions"))
    one = spark.createDataFrame([(1, "AAA", None, "one")], S.AIRPORTS)
    two = spark.createDataFrame([(2, "BBB", None, "two"), (3, "CCC", None, "three")], S.AIRPORTS)
    store.write({"airports": one}, tag="a")
    store.write({"airports": two}, tag="b")
    assert sorted(r.iata_code for r in store.read("airports").collect()) == ["BBB", "CCC"]
    assert store.has_tag("a") and store.has_tag("b") and not store.has_tag("c")


def test_fact_times_keep_utc(spark):
    store = TableStore(spark, WS.fresh(spark, "test-utc"))
    t = dt.datetime(2026, 3, 29, 1, 30)
    fd = spark.createDataFrame([(1, 1, None, t, None, None, None, None, None, None, None, t)], S.FLIGHT_DELAYS)
    store.write({"flight_delays": fd})
    got = store.read("flight_delays").select(F.date_format("dep_time_utc", "yyyy-MM-dd HH:mm").alias("s")).first().s
    assert got == "2026-03-29 01:30"
