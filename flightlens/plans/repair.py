"""Jobs that mend a published warehouse and check it against the raw documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.functions import text as X
from flightlens.operators import repairs as RP
from flightlens.operators import warehouse as W
from flightlens.plans import load as L
from flightlens.plans.workspace import materialize
from flightlens.sources.store import TableStore, departure_date, flight_bucket


MEMBERS = {"airlines": ("airline_id", ["airline_id"]), "airports": ("airport_id", ["dep_airport_id", "arr_airport_id"])}  # id, and the flights' columns that refer to it


def _merged_flights(store: TableStore, moved_members: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The flight buckets and departure dates that change when flights refer to the members kept and repeats are merged."""
    flights = RP.refer_to_kept(store.read("flights"), moved_members)
    moved = materialize(RP.moved_flights(flights))
    hit = store.read("flight_delays").select("flight_id", "dep_time_utc").join(moved, "flight_id", "left")
    repeated = (hit.groupBy(F.coalesce("kept_id", "flight_id").alias("flight_id"), "dep_time_utc")
                .agg(F.count("*").alias("n"), F.count("kept_id").alias("n_moved")).where("n > 1 or n_moved > 0"))
    dates = [r.d for r in repeated.select(departure_date(F.col("dep_time_utc")).alias("d")).distinct().collect()]
    touched = flights.join(moved, "flight_id", "left").where("changed or kept_id is not null")
    buckets = [r.b for r in touched.select(flight_bucket(F.col("flight_iata")).alias("b")).distinct().collect()]
    tables = {}
    if buckets:
        part = store.read("flights", partitions=buckets)
        tables["flights"] = RP.without_repeats(RP.refer_to_kept(part, moved_members).drop("changed"))
    if dates:
        tables["flight_delays"] = RP.merge_moved_facts(store.read("flight_delays", partitions=dates), moved)
    return tables


def merge_duplicate_flights(store: TableStore, tag: str | None = None) -> bool:
    """Keep one flight per route key and one fact per departure, and publish both tables together.

    Only the flight buckets and departure dates that hold a repeat are read whole and rewritten. Returns
    whether there was anything to mend; if not, nothing is written.
    """
    tables = _merged_flights(store, {})
    if tables:
        store.write(tables, tag=tag, partial=set(tables))
    return bool(tables)


def unify_member_codes(store: TableStore, tag: str | None = None) -> bool:
    """Keep one airline and one airport per code, however it was spelled, and publish all four tables together.

    Flights then refer to the members kept, and flights and facts that now repeat are merged. Returns whether
    there was anything to mend; if not, nothing is written.
    """
    tables, moved = {}, {}
    for name, (id_column, references) in MEMBERS.items():
        members = store.read(name)
        if members.where(~F.col("iata_code").eqNullSafe(X.clean_code("iata_code"))).isEmpty() and RP.moved_members(members, id_column).isEmpty():
            continue
        tables[name] = RP.without_spellings(members, id_column)
        moved |= dict.fromkeys(references, materialize(RP.moved_members(members, id_column)))
    merged = _merged_flights(store, moved)
    if tables or merged:
        store.write(tables | merged, tag=tag, partial=set(merged))
    return bool(tables or merged)


def reconcile_warehouse(delays_raw: DataFrame, warehouse: dict[str, DataFrame]) -> DataFrame:
    """Compare a warehouse with one built anew from the raw delay documents; see ``repairs.reconcile``."""
    none = {name: table.limit(0) for name, table in warehouse.items()}
    lookups = delays_raw.sparkSession.createDataFrame([], "iata_code string, payload string, meta struct<airport string, collected_at timestamp, source string>")
    built = L.build_warehouse(delays_raw, lookups, lookups, none).tables
    with_codes = lambda t: W.facts_with_codes(t["flight_delays"], t["flights"], t["airports"], t["airlines"])
    return RP.reconcile(with_codes(built), with_codes(warehouse))
