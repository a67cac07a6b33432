"""The delay report job: one pair summary, every panel under one set of filters."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from flightlens.operators import reports as P


@dataclass
class Filters:
    airports: list[str] | None = None
    search: str = ""
    airlines: list[str] | None = None
    lo: float | None = None
    hi: float | None = None
    top_k: int = 10


def delay_report(flight_delays: DataFrame, flights: DataFrame, airports: DataFrame, airlines: DataFrame,
                 out_dir: str, filters: Filters = Filters()) -> DataFrame:
    """Build the pair summary once (cached), write every panel under ``out_dir``, return the filtered pairs.

    Panels: kpis, delay_by_airport, delay_by_airline, delay_matrix,
    worst_pairs, rank_airports, rank_airlines and delay_by_hour.  The
    hourly panel filters the detail rows by airport and by airline
    separately.  An empty selection gives empty panels and zero KPIs.
    """
    pairs = P.pair_summary(flight_delays, flights, airports, airlines).cache()
    labelled = P.label_pairs(pairs)
    filtered = P.filter_pairs(labelled, filters.airports, filters.search, filters.airlines,
                              filters.lo, filters.hi).cache()
    panels = {
        "kpis": P.kpis(filtered),
        "delay_by_airport": P.delay_by_airport(filtered),
        "delay_by_airline": P.delay_by_airline(filtered),
        "delay_matrix": P.delay_matrix(filtered),
        "worst_pairs": P.worst_pairs(filtered, filters.top_k),
        "rank_airports": P.rank_airports(filtered),
        "rank_airlines": P.rank_airlines(filtered),
        "delay_by_hour": P.hourly_profile(flight_delays, flights, airports, airlines, filtered),
    }
    base = out_dir.rstrip("/")
    for name, df in panels.items():
        df.write.mode("overwrite").parquet(f"{base}/{name}")
    filtered.write.mode("overwrite").parquet(f"{base}/filtered_pairs")
    pairs.unpersist()
    return filtered
