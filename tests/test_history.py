"""Versions of departures against a literal fold of their observations."""

import datetime as dt
import json
from flightlens.plans import runs
from tests import brute
from tests.helpers import rows_of


def canon(rows):
    return sorted(map(tuple, rows), key=repr)


def test_history_equals_a_fold(spark, folder):
    current = [(r["flight_iata"], r["dep_time_utc"], r["payload"], r["meta"]) for r in rows_of(folder, "delays_raw")]
    want = brute.delay_history(current, rows_of(folder, "api_responses"))
    got = runs.delay_history(spark, folder).collect()
    assert canon(got) == canon(want)
    latest = [(r.flight_iata, r.dep_time_utc) for r in got if r.valid_to is None]
    assert len(latest) == len(set(latest)) == len({w[:2] for w in want})
