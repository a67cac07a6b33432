"""Response-log operators against plain-Python statements of their rules."""

from collections import Counter

from pyspark.sql import functions as F

from flightlens import session
from flightlens.functions import variants as V
from flightlens.operators import responses as R
from flightlens.sources.tables import read_table
from tests import brute
from tests.helpers import parsed, rows_of


def test_read_responses_validity(spark, folder):
    got = R.read_responses(read_table(spark, folder, "api_responses")).collect()
    exp = rows_of(folder, "api_responses")
    assert len(got) == len(exp)
    want = Counter((r["seq"], brute.strict(r["body"])[0]) for r in exp)
    assert Counter((r.seq, r.is_valid) for r in got) == want
    for r in got:
        assert (r.body is None) == (not r.is_valid)


def test_repeated_member_names_keep_the_last_value(spark):
    session.prepare(spark)
    df = spark.createDataFrame([('{"a": 1, "a": 2}',)], "body string")
    assert df.select(F.to_json(V.parse_strict("body")).alias("x")).first().x == '{"a":2}'


def test_classify_responses(spark, folder):
    got = Counter((r.seq, r.is_api_error, r.is_quota_error, r.error_text)
                  for r in R.classify_responses(read_table(spark, folder, "api_responses")).collect())
    want = Counter((r["seq"],) + brute.classify(r["body"]) for r in rows_of(folder, "api_responses"))
    assert got == want


def test_unwrap_responses(spark, folder):
    got = Counter((r.seq, r.pos, json_key(parsed(r.record)))
                  for r in R.unwrap_responses(read_table(spark, folder, "api_responses")).collect())
    want = Counter()
    for r in rows_of(folder, "api_responses"):
        for pos, rec in enumerate(brute.records(r["body"])):
            want[(r["seq"], pos, json_key(rec))] += 1
    assert got == want


def json_key(v):
    """Canonical text of a JSON value; 8.0 and 8 are the same JSON number."""
    import json

    def norm(x):
        if isinstance(x, float) and x.is_integer():
            return int(x)
        if isinstance(x, dict):
            return {k: norm(y) for k, y in x.items()}
        if isinstance(x, list):
            return [norm(y) for y in x]
        return x
    return json.dumps(norm(v), sort_keys=True)


def test_collection_counts(spark, folder):
    got = {(r.endpoint, r.request_code): (r.n_responses, r.n_records, r.n_empty)
           for r in R.collection_counts(read_table(spark, folder, "api_responses")).collect()}
    per_seq = {}
    for r in rows_of(folder, "api_responses"):
        if r["endpoint"] in ("flights", "delays"):
            per_seq[r["seq"]] = (r["endpoint"], r["request_code"], len(brute.records(r["body"])))
    want = {}
    for ep, code, n in per_seq.values():
        a, b, c = want.get((ep, code), (0, 0, 0))
        want[(ep, code)] = (a + 1, b + n, c + (n == 0))
    assert got == want


def test_discover_airlines(spark, folder):
    got = {r.code for r in R.discover_airlines(read_table(spark, folder, "api_responses")).collect()}
    want = set()
    for r in rows_of(folder, "api_responses"):
        if r["endpoint"] not in ("flights", "delays"):
            continue
        for rec in brute.records(r["body"]):
            if isinstance(rec, dict) and isinstance(rec.get("airline_iata"), str):
                c = rec["airline_iata"].strip().upper()
                if len(c) == 2 and c.isalnum():
                    want.add(c)
    assert got == want


def test_quota_and_object_cases(spark):
    # Made-up envelopes for the test: a nested quota code, a top-level code,
    # a message, an error whose message alone mentions the limit, and a
    # single-object response.
    rows = [(1, "delays", "AAA", None, '{"error":{"code":"month_limit_exceeded"}}'),
            (2, "delays", "AAA", None, '{"code":"day_limit_exceeded"}'),
            (3, "delays", "AAA", None, '{"message":"Limit EXCEEDED"}'),
            (4, "delays", "AAA", None, '{"error":{"message":"limit exceeded"}}'),
            (5, "airports", "AAA", None, '{"response":{"a":1}}'),
            (6, "airports", "AAA", None, '{"response":{}}'),
            (7, "delays", "AAA", None, '{"response":[]}'),
            (8, "delays", "AAA", None, '{"a":1} trailing'),
            (9, "delays", "AAA", None, '{"code":0,"message":"","error":{}}')]
    df = spark.createDataFrame(rows, "seq bigint, endpoint string, request_code string, "
                                     "collected_at timestamp, body string")
    c = {r.seq: (r.is_api_error, r.is_quota_error) for r in R.classify_responses(df).collect()}
    assert c[1] == (True, True) and c[2] == (True, True) and c[3] == (True, True)
    assert c[4] == (True, False)
    assert c[9] == (False, False)
    u = R.unwrap_responses(df).collect()
    assert sorted((r.seq, r.record) for r in u) == [(5, '{"a":1}'), (6, "{}")]
    v = {r.seq: r.is_valid for r in R.read_responses(df).collect()}
    assert v[8] is False and v[1] is True


def test_stale_airports_boundary(spark):
    hubs = spark.createDataFrame([("AAA", 1), ("BBB", 2), ("CCC", 3), ("DDD", 4)], "hub_code string, list_pos int")
    raw = spark.sql("""
        SELECT * FROM VALUES
          ('AAA', '{}', named_struct('airport', CAST(NULL AS STRING), 'collected_at', TIMESTAMP'2026-04-04 00:00:00', 'source', 'lookup_airports')),
          ('BBB', '{}', named_struct('airport', CAST(NULL AS STRING), 'collected_at', TIMESTAMP'2026-04-03 23:59:59.999999', 'source', 'lookup_airports')),
          ('CCC', '{}', CAST(NULL AS STRUCT<airport: STRING, collected_at: TIMESTAMP, source: STRING>))
        AS t(iata_code, payload, meta)""")
    got = {r.hub_code for r in R.stale_airports(hubs, raw, "2026-04-05 00:00:00", 24).collect()}
    assert got == {"BBB", "CCC", "DDD"}


def test_scope_to_hubs_exact(spark, folder):
    df = R.scope_to_hubs(read_table(spark, folder, "api_responses"), read_table(spark, folder, "hubs"))
    hubs = {r["hub_code"] for r in rows_of(folder, "hubs")}
    n = 0
    for r in rows_of(folder, "api_responses"):
        if r["endpoint"] in ("flights", "delays"):
            n += sum(1 for rec in brute.records(r["body"])
                     if isinstance(rec, dict) and isinstance(rec.get("dep_iata"), str) and rec["dep_iata"] in hubs)
    assert df.count() == n
    assert df.where(~F.col("dep_iata").isin(list(hubs))).count() == 0
