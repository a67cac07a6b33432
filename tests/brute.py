"""Plain-Python statements of the collect and load rules, row by row.

They are slow on purpose: each follows the written rule literally, so the
Spark operators can be checked against them on small tables.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

QUOTA = ("month_limit_exceeded", "day_limit_exceeded", "limit_exceeded")
MIN_TS = dt.datetime(1, 1, 1)


def _reject_constant(name):
    raise ValueError(name)


def strict(body):
    """(is_valid, value) of a body under standard JSON."""
    if body is None:
        return False, None
    try:
        return True, json.loads(body, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return False, None


def truthy(v):
    return bool(v)


def classify(body):
    ok, d = strict(body)
    if not ok or not isinstance(d, dict):
        return False, False, None
    api = "response" not in d and (truthy(d.get("code")) or truthy(d.get("message")) or truthy(d.get("error")))
    err = d.get("error")
    code = d.get("code")
    msg = d.get("message")
    quota = ((isinstance(err, dict) and isinstance(err.get("code"), str) and err.get("code") in QUOTA)
             or (isinstance(code, str) and code in QUOTA)
             or (isinstance(msg, str) and "limit" in msg.lower() and "exceed" in msg.lower()))
    text = None
    if api:
        v = err if truthy(err) else msg
        text = v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))
    return api, bool(quota), text


def records(body):
    """The records a response carries, in order."""
    ok, d = strict(body)
    if not ok or not isinstance(d, dict) or "response" not in d:
        return []
    r = d["response"]
    if isinstance(r, list):
        return list(r)
    if isinstance(r, dict):
        return [r]
    return []


def _s(v):
    return v if isinstance(v, str) else None


def _order_time(t):
    return (t is not None, t.replace(tzinfo=None) if t is not None else MIN_TS)


def feed_observations(current_rows, log_rows, endpoint, source):
    """Per key, the observations (order, fields, meta), oldest first.

    current_rows: (flight_iata, dep_time_utc, payload, meta); log_rows: dicts of the response log.
    """
    obs = {}
    for fi, dtu, payload, meta in current_rows:
        t = meta["collected_at"] if meta else None
        obs.setdefault((fi, dtu), []).append((_order_time(t) + (0, -1, -1, payload), json.loads(payload), meta))
    seen = set()
    for r in log_rows:
        if r["endpoint"] != endpoint:
            continue
        ident = (r["seq"], r["endpoint"], r["request_code"], r["collected_at"], r["body"])
        if ident in seen:
            continue
        seen.add(ident)
        for pos, rec in enumerate(records(r["body"])):
            if not isinstance(rec, dict):
                continue
            key = (_s(rec.get("flight_iata")), _s(rec.get("dep_time_utc")))
            meta = {"airport": r["request_code"], "collected_at": r["collected_at"], "source": source}
            obs.setdefault(key, []).append((_order_time(r["collected_at"]) + (1, r["seq"], pos, ""), rec, meta))
    for items in obs.values():
        items.sort(key=lambda x: x[0])
    return obs


def merge_feed(current_rows, log_rows, endpoint, source):
    """The merged document and lineage of every key; inputs as for feed_observations."""
    out = {}
    for key, items in feed_observations(current_rows, log_rows, endpoint, source).items():
        doc, meta = {}, None
        for _, fields, m in items:
            doc.update(fields)
            meta = m
        out[key] = (doc, meta)
    return out


def merge_lookup(current_rows, log_rows, endpoint, source):
    """current_rows: (iata_code, payload, meta). Rows with a NULL code pass through (returned apart)."""
    obs, passthrough = {}, []
    for code, payload, meta in current_rows:
        if code is None:
            passthrough.append((code, json.loads(payload), meta))
            continue
        t = meta["collected_at"] if meta else None
        obs.setdefault(code, []).append((_order_time(t) + (0, -1, -1, payload), json.loads(payload), meta))
    for r in log_rows:
        if r["endpoint"] != endpoint:
            continue
        recs = records(r["body"])
        if not recs or not isinstance(recs[0], dict):
            continue
        rec = recs[0]
        c = rec.get("iata_code")
        key = c if isinstance(c, str) and c != "" else r["request_code"]
        meta = {"airport": None, "collected_at": r["collected_at"], "source": source}
        obs.setdefault(key, []).append((_order_time(r["collected_at"]) + (1, r["seq"], 0, ""), rec, meta))
    out = {}
    for key, items in obs.items():
        items.sort(key=lambda x: x[0])
        doc, meta = {}, None
        for _, fields, m in items:
            doc.update(fields)
            meta = m
        out[key] = (doc, meta)
    return out, passthrough


_INT = re.compile(r"[ \t\n\r\f\v]*[+-]?[0-9]+[ \t\n\r\f\v]*")
_TS = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}(:[0-9]{2})?")


def lenient_int(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        if math.isinf(v) or math.isnan(v):
            return None
        return int(v)
    if isinstance(v, str) and _INT.fullmatch(v):
        return int(v)
    return None


def parse_time(v):
    if not isinstance(v, str) or not _TS.fullmatch(v):
        return None
    fmt = "%Y-%m-%d %H:%M:%S" if len(v) == 19 else "%Y-%m-%d %H:%M"
    try:
        return dt.datetime.strptime(v, fmt)
    except ValueError:
        return None


def _text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))


SPELLINGS = {"dep_delay": "dep_delayed", "arr_delay": "arr_delayed", "total_delay": "delayed"}


def normalize(payload: dict):
    out = {}
    for main, alt in SPELLINGS.items():
        v = payload.get(main)
        out[main] = lenient_int(v if v is not None else payload.get(alt))
    out["duration"] = lenient_int(payload.get("duration"))
    out["dep_time_parsed"] = parse_time(payload.get("dep_time_utc"))
    for f in ("dep_estimated_utc", "arr_time_utc", "arr_estimated_utc"):
        out[f] = parse_time(payload.get(f))
    return out


def validate(payload: dict):
    def s(f):
        return _s(payload.get(f))
    for f in ("airline_iata", "airline_icao", "dep_iata", "dep_icao", "arr_iata", "arr_icao"):
        if s(f) is not None and len(s(f)) > 8:
            return "rejected"
    for f in ("flight_iata", "flight_icao", "flight_number"):
        if s(f) is not None and len(s(f)) > 32:
            return "rejected"
    dep = payload.get("dep_time_utc")
    if dep is None or dep == "":
        return "skipped"
    st = _text(payload.get("status"))
    if st is not None and len(st) > 32:
        return "rejected"
    n = normalize(payload)
    if n["dep_time_parsed"] is None:
        return "rejected"
    for f in ("dep_estimated_utc", "arr_time_utc", "arr_estimated_utc"):
        if payload.get(f) is not None and n[f] is None:
            return "rejected"
    for f in ("dep_delay", "arr_delay", "total_delay", "duration"):
        if n[f] is not None and not (-2 ** 31 <= n[f] <= 2 ** 31 - 1):
            return "rejected"
    return "ok"


def delay_history(current_rows, log_rows):
    """Rows (flight_iata, dep_time_utc, valid_from, valid_to, status, dep_delay, arr_delay, total_delay)."""
    out = []
    for key, items in feed_observations(current_rows, log_rows, "delays", "feed_delays").items():
        doc, at = {}, {}
        for order, fields, _ in items:
            doc.update(fields)
            n = normalize(doc)
            at[order[1] if order[0] else None] = (_text(doc.get("status")), n["dep_delay"], n["arr_delay"], n["total_delay"])
        versions = []
        for t, values in at.items():
            if not versions or versions[-1][1] != values:
                versions.append((t, values))
        for (t, values), later in zip(versions, [*versions[1:], (None, None)]):
            out.append((*key, t, later[0], *values))
    return out


def _nz(v):
    return v if isinstance(v, str) and v != "" else None


def rebuild_facts(delay_rows):
    """delay_rows: (flight_iata, dep_time_utc, payload, meta). Facts of a load from empty tables."""
    best = {}
    for fi, dtu, payload, meta in delay_rows:
        p = json.loads(payload)
        if validate(p) != "ok":
            continue
        n = normalize(p)
        key = (_nz(fi), _nz(p.get("dep_iata")), _nz(p.get("arr_iata")), n["dep_time_parsed"])
        ca = meta["collected_at"].replace(tzinfo=None) if meta and meta["collected_at"] else None
        order = (ca is not None, ca or MIN_TS, fi is not None, fi or "", dtu is not None, dtu or "")
        row = (_text(p.get("status")), n["dep_estimated_utc"], n["arr_time_utc"], n["arr_estimated_utc"],
               n["dep_delay"], n["arr_delay"], n["total_delay"], n["duration"], ca)
        if key not in best or order >= best[key][0]:
            best[key] = (order, row)
    return {k: v[1] for k, v in best.items()}


def upsert_dimension(current_rows, raw_rows, delay_rows, kind):
    """Per code: last non-NULL ICAO code and name over current row, fitting lookups, usable delay records."""
    obs = {}
    for r in current_rows:
        obs.setdefault(r["iata_code"], []).append(((0,), r["icao_code"], r["name"]))
    for r in raw_rows:
        code = r["iata_code"]
        if not code:
            continue
        p = json.loads(r["payload"])
        icao, name = _s(p.get("icao_code")), _s(p.get("name"))
        if len(code) > 8 or (icao is not None and len(icao) > 8):
            continue
        t = r["meta"]["collected_at"] if r["meta"] else None
        obs.setdefault(code, []).append(((1,) + _order_time(t), icao, name))
    for r in delay_rows:
        p = json.loads(r["payload"])
        if validate(p) == "rejected":
            continue
        t = r["meta"]["collected_at"] if r["meta"] else None
        order = (2,) + _order_time(t) + (r["flight_iata"] is not None, r["flight_iata"] or "",
                                         r["dep_time_utc"] is not None, r["dep_time_utc"] or "")
        pairs = ([("dep_iata", "dep_icao"), ("arr_iata", "arr_icao")] if kind == "airport"
                 else [("airline_iata", "airline_icao")])
        for sub, (cf, icf) in enumerate(pairs):
            code = _nz(p.get(cf))
            if code is not None:
                obs.setdefault(code, []).append((order + (sub,), _text(p.get(icf)), None))
    out = {}
    for code, items in obs.items():
        items.sort(key=lambda x: x[0])
        icao = name = None
        for _, i, n in items:
            icao = i if i is not None else icao
            name = n if n is not None else name
        out[code] = (icao, name)
    return out


def load_facts(current: dict, raw_delays, raw_airports, raw_airlines):
    """Facts after a load onto current tables, as (flight codes, departure, values) rows."""
    ap_code = {r["airport_id"]: r["iata_code"] for r in current["airports"]}
    flights = {r["flight_id"]: r for r in current["flights"]}
    key_of = {}
    for fid, f in flights.items():
        key = (_nz(f["flight_iata"]), _nz(ap_code.get(f["dep_airport_id"])), _nz(ap_code.get(f["arr_airport_id"])))
        key_of[fid] = key
    first_id = {}
    for fid, key in key_of.items():
        first_id[key] = min(first_id.get(key, fid), fid)
    facts = {}
    for r in current["flight_delays"]:
        t = lambda c: as_naive_ts(r[c])
        facts.setdefault((("id", r["flight_id"]), t("dep_time_utc")), []).append(
            (r["status"], t("dep_estimated_utc"), t("arr_time_utc"), t("arr_estimated_utc"), r["dep_delay"],
             r["arr_delay"], r["total_delay"], r["duration"], t("collected_at")))
    latest = {}
    for fi, dtu, payload, meta in ((r["flight_iata"], r["dep_time_utc"], r["payload"], r["meta"]) for r in raw_delays):
        p = json.loads(payload)
        if validate(p) != "ok":
            continue
        n = normalize(p)
        key = (_nz(fi), _nz(p.get("dep_iata")), _nz(p.get("arr_iata")))
        ident = ("id", first_id[key]) if key in first_id else ("new", key)
        ca = meta["collected_at"].replace(tzinfo=None) if meta and meta["collected_at"] else None
        order = (ca is not None, ca or MIN_TS, fi is not None, fi or "", dtu is not None, dtu or "")
        row = (_text(p.get("status")), n["dep_estimated_utc"], n["arr_time_utc"], n["arr_estimated_utc"],
               n["dep_delay"], n["arr_delay"], n["total_delay"], n["duration"], ca)
        k = (ident, n["dep_time_parsed"])
        if k not in latest or order >= latest[k][0]:
            latest[k] = (order, row)
    for k, (_, row) in latest.items():
        facts[k] = [row]
    out = []
    for (ident, dep), rows in facts.items():
        if ident[0] == "id":
            f = flights.get(ident[1])
            codes = ((f["flight_iata"], ap_code.get(f["dep_airport_id"]), ap_code.get(f["arr_airport_id"]))
                     if f else (None, None, None))
        else:
            codes = ident[1]
        for row in rows:
            out.append(codes + (dep,) + row)
    return out


def as_naive_ts(t):
    return t.replace(tzinfo=None) if t is not None and t.tzinfo is not None else t
