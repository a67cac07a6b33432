"""Repairing and proving a warehouse: repeated flights, and facts against their raw documents."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlens.functions import text as X

ROUTE_KEY = ["flight_iata", "dep_airport_id", "arr_airport_id"]
DEPARTURE_KEY = ["flight_iata", "dep_airport", "arr_airport", "dep_time_utc"]
COMPARED = ["arr_delay", "arr_estimated_utc", "arr_time_utc", "dep_delay", "dep_estimated_utc", "duration", "status", "total_delay"]


def same_key(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    """Equality of key columns, nulls matching nulls."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns])


def moved_flights(flights: DataFrame) -> DataFrame:
    """flight_id and kept_id of every flight that repeats the route key of one with a smaller id."""
    kept = flights.groupBy(*ROUTE_KEY).agg(F.min("flight_id").alias("kept_id"), F.count("*").alias("n")).where("n > 1")
    return flights.join(kept, same_key(flights, kept, ROUTE_KEY)).where("flight_id <> kept_id").select("flight_id", "kept_id")


def without_repeats(flights: DataFrame) -> DataFrame:
    """One flight per route key: the one with the smallest id, unchanged."""
    row = F.struct(*flights.columns)
    return flights.groupBy(*[F.col(c).alias(f"_{c}") for c in ROUTE_KEY]).agg(F.min_by(row, "flight_id").alias("r")).select("r.*")


def _spelling_groups(members: DataFrame, id_column: str) -> DataFrame:
    """Members with `code`, their cleaned code, and `own`, which keeps those without a code apart."""
    return members.select("*", X.clean_code("iata_code").alias("code"), F.when(F.col("iata_code").isNull(), F.col(id_column)).alias("own"))


def moved_members(members: DataFrame, id_column: str) -> DataFrame:
    """member_id and kept_id of every airline or airport that spells the code of one with a smaller id differently."""
    m = _spelling_groups(members, id_column)
    kept = m.groupBy("code", "own").agg(F.min(id_column).alias("kept_id"))
    both = m.join(kept, same_key(m, kept, ["code", "own"]))
    return both.where(F.col(id_column) != F.col("kept_id")).select(F.col(id_column).alias("member_id"), "kept_id")


def without_spellings(members: DataFrame, id_column: str) -> DataFrame:
    """One airline or airport per code, stripped of white space and in upper case: the one with the smallest id.

    Its ICAO code and name are each the first non-null value of all spellings, the clean one first, then by id,
    together with the order of the observation that set it. An empty text is a value.
    """
    m = _spelling_groups(members, id_column)
    rank = F.struct(F.col("iata_code") != F.col("code"), F.col(id_column))
    first = lambda value, order: F.min(F.when(F.col(value).isNotNull(), F.struct(rank.alias("rank"), value, order))).alias(f"first_{value}")
    one = m.groupBy("code", "own").agg(F.min(id_column).alias(id_column), first("icao_code", "icao_ord"), first("name", "name_ord"))
    return one.select(id_column, F.col("code").alias("iata_code"), "first_icao_code.icao_code", "first_name.name", "first_icao_code.icao_ord", "first_name.name_ord")


def refer_to_kept(flights: DataFrame, moved: dict[str, DataFrame]) -> DataFrame:
    """Flights with the ids of members that went replaced by those kept; `changed` marks the flights this concerns.

    `moved` holds `moved_members` per id column of flights. Null and unknown ids stay.
    """
    changed, columns = F.lit(False), {c: F.col(c) for c in flights.columns}
    for c, members in moved.items():
        flights = flights.join(members.select(F.col("member_id").alias(f"{c}_old"), F.col("kept_id").alias(f"{c}_new")), F.col(c) == F.col(f"{c}_old"), "left")
        columns[c] = F.coalesce(f"{c}_new", c).alias(c)
        changed = changed | F.col(f"{c}_new").isNotNull()
    return flights.select(*columns.values(), changed.alias("changed"))


def merge_moved_facts(flight_delays: DataFrame, moved: DataFrame) -> DataFrame:
    """Facts under the flights kept, one per flight and departure: the one collected last, with all its values.

    An unknown collection time counts as oldest, and the largest delay_id decides ties. Facts are reduced in
    every task before the shuffle, so a flight with very many copies costs one row per task and departure.
    """
    facts = flight_delays.join(moved, "flight_id", "left").withColumn("flight_id", F.coalesce("kept_id", "flight_id"))
    order = F.struct(F.col("collected_at").isNotNull().alias("known"), "collected_at", "delay_id")
    others = [c for c in flight_delays.columns if c not in ("flight_id", "dep_time_utc")]
    last = facts.groupBy("flight_id", "dep_time_utc").agg(F.max_by(F.struct(*others), order).alias("r"))
    return last.select("flight_id", "dep_time_utc", "r.*").select(flight_delays.columns)


def reconcile(raw_facts: DataFrame, stored_facts: DataFrame) -> DataFrame:
    """Warehouse facts against the facts that the raw documents give, both identified by their flight's codes.

    One row per flight code, departure and arrival airport and departure time on either side; nulls and empty
    texts match each other. `outcome` is missing (only in the raw documents), unbacked (only in the warehouse),
    different or equal; `differing` names the columns in which some stored fact deviates, and `n_facts`
    counts the stored facts. Stored facts are first reduced to extremes per key, so repeated flights never
    multiply in the join.
    """
    nonempty = lambda c: F.when(F.col(c) != "", F.col(c)).alias(c)
    keyed = lambda df, values: df.select(*map(nonempty, DEPARTURE_KEY[:3]), "dep_time_utc", *values)
    raw = keyed(raw_facts, [F.struct(*COMPARED).alias("raw")])
    stored = (keyed(stored_facts, COMPARED).groupBy(*(F.col(c).alias(f"_{c}") for c in DEPARTURE_KEY))
              .agg(F.count("*").alias("n"), F.struct(*(F.min(c).alias(c) for c in COMPARED)).alias("low"),
                   F.struct(*(F.max(c).alias(c) for c in COMPARED)).alias("high"), F.struct(*(F.count(c).alias(c) for c in COMPARED)).alias("filled")))
    both = raw.join(stored, reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in DEPARTURE_KEY]), "full_outer")

    def deviates(c: str) -> Column:
        """Whether some stored value is not the raw one: a null among values, a value for a null, or other extremes."""
        same = F.when(F.col(f"raw.{c}").isNull(), F.col(f"filled.{c}") == 0).otherwise(
            (F.col(f"filled.{c}") == F.col("n")) & (F.col(f"low.{c}") == F.col(f"raw.{c}")) & (F.col(f"high.{c}") == F.col(f"raw.{c}")))
        return F.when(~same, F.lit(c))

    found = F.when(F.col("raw").isNotNull() & F.col("n").isNotNull(), F.array_compact(F.array(*map(deviates, COMPARED)))).otherwise(F.array().cast("array<string>"))
    outcome = (F.when(F.col("n").isNull(), "missing").when(F.col("raw").isNull(), "unbacked")
               .when(F.size("differing") > 0, "different").otherwise("equal"))
    named = both.select(*(F.coalesce(c, f"_{c}").alias(c) for c in DEPARTURE_KEY), "raw", "n", found.alias("differing"))
    return named.select(*DEPARTURE_KEY, outcome.alias("outcome"), F.coalesce("n", F.lit(0)).cast("long").alias("n_facts"), "differing")
