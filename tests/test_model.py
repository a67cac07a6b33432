"""Model stage: split, encoding, metrics, scoring input, floor, save and load."""

import math
import random

import pytest
from pyspark.sql import functions as F

from flightlens import schemas as S
from flightlens.operators import model as M
from flightlens.operators import model_store as MS
from flightlens.plans import workspace as WS
from flightlens.sources.tables import read_table, read_tables

WAREHOUSE = ("flight_delays", "flights", "airports", "airlines")


def _training(spark, folder):
    t = read_tables(spark, folder, *WAREHOUSE)
    return M.training_set(t["flight_delays"], t["flights"], t["airports"], t["airlines"])


def test_training_set_calendar_parts(spark):
    import datetime as dt
    fd = spark.createDataFrame([(1, 10, None, dt.datetime(2024, 1, 7, 10, 30), None, None, None, 5, 1, 2, 60, None)],
                               S.FLIGHT_DELAYS)
    fl = spark.createDataFrame([(10, "AF1", None, None, 1, 2, 3)], S.FLIGHTS)
    ap = spark.createDataFrame([(2, "CDG", None, None), (3, "LHR", None, None)], S.AIRPORTS)
    al = spark.createDataFrame([(1, "AF", None, None)], S.AIRLINES)
    r = M.training_set(fd, fl, ap, al).first()
    assert (r.scheduled_dep_hour, r.day_of_week, r.month) == (10, 0, 1)
    assert (r.airline, r.origin_airport, r.destination_airport) == ("AF", "CDG", "LHR")


def test_split_is_reproducible_and_about_a_fifth(spark):
    df = spark.range(20000).select(F.col("id").alias("delay_id"))
    a = M.split_training_set(df)
    b = M.split_training_set(df.repartition(7).orderBy(F.rand(3)))
    share = a.where("is_test").count() / 20000
    assert abs(share - 0.2) <= 0.01
    assert sorted(a.collect()) == sorted(b.collect())


def test_split_needs_200_rows(spark):
    with pytest.raises(ValueError):
        M.split_training_set(spark.range(199).select(F.col("id").alias("delay_id")))
    assert M.split_training_set(spark.range(200).select(F.col("id").alias("delay_id"))).count() == 200


def test_encoding_slots_and_unseen_codes(spark):
    train = spark.createDataFrame([(1, "x", "A", "B", 1, 2, 3, 4), (2, "y", "A", "B", 5, 6, 7, 8)],
                                  "delay_id long, airline string, origin_airport string, destination_airport string, "
                                  "scheduled_dep_hour int, day_of_week int, month int, duration int")
    rows = train.unionByName(spark.createDataFrame([(3, "new", "A", "B", 0, 0, 1, 9)], train.schema))
    got = {r.delay_id: r.features for r in M.encode_features(train, rows).collect()}
    assert got[1] == [1.0, 0.0, 1.0, 1.0, 1.0, 2.0, 3.0, 4.0]
    assert got[2] == [0.0, 1.0, 1.0, 1.0, 5.0, 6.0, 7.0, 8.0]
    assert got[3][:2] == [0.0, 0.0]


def test_evaluate_model_matches_formula(spark):
    random.seed(1)
    pairs = [(float(random.randint(-20, 90)), random.uniform(-10, 80)) for _ in range(300)]
    df = spark.createDataFrame(pairs, "label double, prediction double")
    r = M.evaluate_model(df).first()
    n = len(pairs)
    mae = sum(abs(y - p) for y, p in pairs) / n
    sse = sum((y - p) ** 2 for y, p in pairs)
    mean = sum(y for y, _ in pairs) / n
    sst = sum((y - mean) ** 2 for y, _ in pairs)
    assert r.n == n and math.isclose(r.mae, mae) and math.isclose(r.rmse, math.sqrt(sse / n))
    assert math.isclose(r.r2, 1 - sse / sst)
    const = spark.createDataFrame([(5.0, 5.0), (5.0, 5.0)], "label double, prediction double")
    assert M.evaluate_model(const).first().r2 == 1.0
    off = spark.createDataFrame([(5.0, 4.0), (5.0, 5.0)], "label double, prediction double")
    assert M.evaluate_model(off).first().r2 == 0.0


def test_prepare_scoring_input(spark):
    # Made-up typed-in requests for the test.
    rows = [(1, None, " af\t", "cdg ", None, "7.0", " 3", "12", "90"),
            (2, None, "BA", "LHR", "JFK", "7.5", "3", "12", "90"),
            (3, None, "BA", "LHR", "JFK", "24", "3", "12", "90"),
            (4, None, None, None, None, "1e3", "", "abc", None),
            (5, None, "ba", "lhr", "jfk", "23", "6", "1", "2000")]
    df = spark.createDataFrame(rows, S.SCORE_REQUESTS)
    got = {r.request_id: r for r in M.prepare_scoring_input(df).collect()}
    assert (got[1].airline, got[1].origin_airport, got[1].scheduled_dep_hour, got[1].day_of_week) == ("AF", "CDG", 7, 3)
    assert got[1].is_valid is True
    assert got[2].scheduled_dep_hour is None and got[2].is_valid is False
    assert got[3].is_valid is False
    assert got[4].scheduled_dep_hour is None and got[4].is_valid is False
    assert got[5].is_valid is True


def test_forest_beats_mean_and_round_trips(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = M.split_training_set(_training(spark, folder)).repartition(4).cache()
    train, test = rows.where(~F.col("is_test")), rows.where("is_test")
    model = M.train_delay_model(train, num_trees=20, max_depth=10)
    labelled = test.withColumn("label", F.col("dep_delay").cast("double"))
    rmse = M.evaluate_model(model.transform(labelled)).first().rmse
    mean = train.agg(F.avg("dep_delay")).first()[0]
    base = M.evaluate_model(labelled.withColumn("prediction", F.lit(mean))).first().rmse
    assert rmse < base
    path = WS.fresh(spark, "test-model")
    MS.save_model(spark, model, path, {"mae": 1.0, "rmse": rmse, "r2": 0.5})
    loaded, meta = MS.load_model(spark, path)
    m = meta.first()
    assert m.features == S.FEATURES and m.target == "dep_delay" and m.rmse == rmse
    prepared = spark.createDataFrame(
        [(i, r.airline.lower() + " ", r.origin_airport, r.destination_airport, str(r.scheduled_dep_hour),
          str(r.day_of_week), str(r.month), str(r.duration)) for i, r in enumerate(test.limit(50).collect())],
        "request_id long, airline string, origin_airport string, destination_airport string, "
        "scheduled_dep_hour string, day_of_week string, month string, duration string")
    # A made-up request with no airline and unreadable numbers.
    bad = spark.createDataFrame([(999, None, "XXX", "YYY", "abc", "", None, "0")], prepared.schema)
    feats = M.prepare_scoring_input(prepared.unionByName(bad)
                                    .withColumn("requested_at", F.lit(None).cast("timestamp")))
    a = {r.request_id: r.predicted_delay for r in M.predict_delays(model, feats).collect()}
    b = {r.request_id: r.predicted_delay for r in M.predict_delays(loaded, feats).collect()}
    assert a == b and all(v is None or v >= 0 for v in a.values())
    assert a[999] is None and all(a[i] is not None for i in a if i != 999)
    assert MS.load_model(spark, WS.fresh(spark, "test-no-model")) is None
