"""The delay report: pair summary, labels, filters, KPIs, rollups, matrix, top pairs, hourly profile.

Everything starts from one join of the fact table to flights, departure
airports and airlines.  Facts are first reduced per flight (count and sum
of ``total_delay``, map-side combined) so that only one row per flight
meets the flight join; a flight holding a third of all facts is then no
hotter than any other.  The summary has one row per airport and airline
pair, so everything downstream of it is small; ``delay_report`` builds it
once and caches it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlens.functions import text as X


def _dims(airports: DataFrame, airlines: DataFrame):
    ap = airports.select(F.col("airport_id").alias("dep_airport_id"), F.col("iata_code").alias("airport"),
                         F.col("name").alias("airport_name"))
    al = (airlines.where(F.col("name").isNotNull() & F.col("iata_code").isNotNull())
          .select("airline_id", F.col("iata_code").alias("airline"), F.col("name").alias("airline_name")))
    return ap, al


def pair_summary(flight_delays: DataFrame, flights: DataFrame, airports: DataFrame,
                 airlines: DataFrame) -> DataFrame:
    """Departures and mean total delay per departure airport and airline, worst first.

    ``nb_vols`` counts fact rows (a flight stored twice counts twice).  The
    mean is the exact integer sum over the count.
    """
    per_flight = (flight_delays.where(F.col("total_delay").isNotNull())
                  .groupBy("flight_id")
                  .agg(F.count("*").alias("n"), F.sum(F.col("total_delay").cast("long")).alias("s")))
    ap, al = _dims(airports, airlines)
    j = (per_flight.join(flights.select("flight_id", "dep_airport_id", "airline_id"), "flight_id")
         .join(ap, "dep_airport_id").join(al, "airline_id"))
    return (j.groupBy("airport", "airport_name", "airline", "airline_name")
            .agg(F.sum("n").cast("long").alias("nb_vols"), F.sum("s").alias("s"))
            .select("airport", "airport_name", "airline", "airline_name", "nb_vols",
                    (F.col("s") / F.col("nb_vols")).cast("double").alias("avg_delay"))
            .orderBy(F.desc("avg_delay"), "airport", "airline"))


def label_pairs(pairs: DataFrame) -> DataFrame:
    """Pairs with display labels 'name (CODE)'; a label is NULL when its name is."""
    return pairs.select("airport", "airline", X.label("airport_name", "airport").alias("airport_label"),
                        X.label("airline_name", "airline").alias("airline_label"), "nb_vols", "avg_delay")


def search_airlines(labelled: DataFrame, text: str = "") -> DataFrame:
    """Distinct airline labels containing the text, ignoring case (empty text keeps all)."""
    lab = labelled.select("airline_label").where(F.col("airline_label").isNotNull()).distinct()
    if text:
        lab = lab.where(F.lower("airline_label").contains(text.lower()))
    return lab


def delay_bounds(pairs: DataFrame) -> DataFrame:
    """Lowest and highest pair average delay over all pairs."""
    return pairs.agg(F.min("avg_delay").alias("lo"), F.max("avg_delay").alias("hi"))


def filter_pairs(labelled: DataFrame, airports: list[str] | None = None, search: str = "",
                 airlines: list[str] | None = None, lo: float | None = None,
                 hi: float | None = None) -> DataFrame:
    """Keep pairs whose airport label AND airline label are selected and whose average lies in [lo, hi].

    ``None`` selections mean the defaults: every non-NULL airport label, and
    every airline label the search text finds.  Missing bounds default to
    the full range of pair averages, which keeps every pair, so they add no
    predicate.  An empty selection keeps nothing.
    """
    df = labelled.where(F.col("airport_label").isNotNull() & F.col("airline_label").isNotNull())
    if airports is not None:
        df = df.where(F.col("airport_label").isin(list(airports))) if airports else df.where(F.lit(False))
    if airlines is not None:
        df = df.where(F.col("airline_label").isin(list(airlines))) if airlines else df.where(F.lit(False))
    if search:
        df = df.where(F.lower("airline_label").contains(search.lower()))
    if lo is not None:
        df = df.where(F.col("avg_delay") >= F.lit(float(lo)))
    if hi is not None:
        df = df.where(F.col("avg_delay") <= F.lit(float(hi)))
    return df


def default_pairs(pairs: DataFrame) -> DataFrame:
    """What the default filters keep: pairs whose airport has a name."""
    return filter_pairs(label_pairs(pairs))


def kpis(filtered: DataFrame) -> DataFrame:
    """Airports, airlines, departures and the unweighted mean of pair averages (one decimal)."""
    return filtered.agg(
        F.count_distinct("airport").cast("long").alias("n_airports"),
        F.count_distinct("airline").cast("long").alias("n_airlines"),
        F.coalesce(F.sum("nb_vols"), F.lit(0)).cast("long").alias("n_departures"),
        F.coalesce(F.bround(F.avg("avg_delay"), 1), F.lit(0.0)).cast("double").alias("mean_delay"))


def delay_by_airport(filtered: DataFrame) -> DataFrame:
    """Unweighted mean of pair averages and summed departures per airport."""
    return filtered.groupBy("airport").agg(F.avg("avg_delay").alias("avg_delay"),
                                           F.sum("nb_vols").cast("long").alias("nb_vols"))


def delay_by_airline(filtered: DataFrame) -> DataFrame:
    """Unweighted mean of pair averages and summed departures per airline."""
    return filtered.groupBy("airline").agg(F.avg("avg_delay").alias("avg_delay"),
                                           F.sum("nb_vols").cast("long").alias("nb_vols"))


def _ranked(df: DataFrame, code: str) -> DataFrame:
    # The rollup has one row per airport or airline, so a global ordering window is small.
    w = Window.orderBy(F.desc("avg_delay"), F.asc(code))
    return df.select(F.row_number().over(w).cast("int").alias("rank"), code, "avg_delay", "nb_vols")


def rank_airports(filtered: DataFrame) -> DataFrame:
    return _ranked(delay_by_airport(filtered), "airport")


def rank_airlines(filtered: DataFrame) -> DataFrame:
    return _ranked(delay_by_airline(filtered), "airline")


def delay_matrix(filtered: DataFrame) -> DataFrame:
    """Airport by airline grid in long form; an absent pair is NULL, never 0.

    Each airport's pairs are gathered into a map (bounded by the number of
    airlines), and the sorted list of airlines comes from a scalar subquery
    that Spark evaluates once and ships to every task; each airport row then
    expands over that list.  No join is needed to form the grid.
    """
    codes = filtered.agg(F.array_sort(F.collect_set("airline")).alias("codes")).scalar()
    per_airport = filtered.groupBy("airport").agg(
        F.map_from_entries(F.collect_list(F.struct("airline", "avg_delay"))).alias("m"))
    return (per_airport.withColumn("codes", codes)
            .select("airport", "m", F.explode("codes").alias("airline"))
            .select("airport", "airline", F.element_at("m", F.col("airline")).alias("avg_delay")))


def worst_pairs(filtered: DataFrame, k: int = 10) -> DataFrame:
    """The k pairs with the highest average delay, ties by airport then airline."""
    top = filtered.orderBy(F.desc("avg_delay"), "airport", "airline").limit(k)
    w = Window.orderBy(F.desc("avg_delay"), F.asc("airport"), F.asc("airline"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "airport", "airline", "nb_vols",
                      "avg_delay")


def delay_detail(flight_delays: DataFrame, flights: DataFrame, airports: DataFrame,
                 airlines: DataFrame) -> DataFrame:
    """One row per reported departure: airport, airline, scheduled UTC hour, total delay."""
    ap, al = _dims(airports, airlines)
    f = (flight_delays.where(F.col("total_delay").isNotNull())
         .select("flight_id", F.hour("dep_time_utc").cast("int").alias("dep_hour"),
                 F.col("total_delay").cast("int").alias("delay")))
    return (f.join(flights.select("flight_id", "dep_airport_id", "airline_id"), "flight_id")
            .join(ap.select("dep_airport_id", "airport"), "dep_airport_id")
            .join(al.select("airline_id", "airline"), "airline_id")
            .select("airport", "airline", "dep_hour", "delay"))


def filter_detail(detail: DataFrame, filtered: DataFrame) -> DataFrame:
    """Detail rows whose airport and whose airline each occur among the filtered pairs, tested separately."""
    ap = filtered.select("airport").distinct()
    al = filtered.select("airline").distinct()
    return (detail.join(ap, "airport", "left_semi").join(al, "airline", "left_semi")
            .select(*detail.columns))


def delay_by_hour(detail: DataFrame) -> DataFrame:
    """Row-weighted mean total delay per scheduled UTC hour."""
    return detail.groupBy("dep_hour").agg(F.avg("delay").alias("delay"))


def hourly_profile(flight_delays: DataFrame, flights: DataFrame, airports: DataFrame, airlines: DataFrame,
                   filtered: DataFrame) -> DataFrame:
    """``delay_by_hour(filter_detail(delay_detail(...), filtered))`` computed from per-flight partial sums.

    Facts are reduced to (flight, hour) count and sum before the flight
    join (map-side combined), the airport and airline filters are applied
    to those partial rows, and the hourly mean is the exact integer sum
    over the count, so the result equals the row-weighted mean.
    """
    part = (flight_delays.where(F.col("total_delay").isNotNull())
            .groupBy("flight_id", F.hour("dep_time_utc").cast("int").alias("dep_hour"))
            .agg(F.count("*").alias("n"), F.sum(F.col("total_delay").cast("long")).alias("s")))
    ap, al = _dims(airports, airlines)
    j = (part.join(flights.select("flight_id", "dep_airport_id", "airline_id"), "flight_id")
         .join(ap.select("dep_airport_id", "airport"), "dep_airport_id")
         .join(al.select("airline_id", "airline"), "airline_id"))
    kept = (j.join(filtered.select("airport").distinct(), "airport", "left_semi")
            .join(filtered.select("airline").distinct(), "airline", "left_semi"))
    return (kept.groupBy("dep_hour").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
            .select("dep_hour", (F.col("s") / F.col("n")).cast("double").alias("delay")))


def filter_options(pairs: DataFrame) -> DataFrame:
    """Filter choices (airport and airline labels) and scoring codes, from the unfiltered summary."""
    choices = {"airport_label": "airport_label", "airline_label": "airline_label", "airline_code": "airline", "airport_code": "airport"}
    each = F.inline(F.array(*(F.struct(F.lit(kind).alias("kind"), F.col(column).alias("value")) for kind, column in choices.items())))
    return label_pairs(pairs).select(each).where(F.col("value").isNotNull()).distinct()
