"""SQL (DuckDB dialect) stating what the report queries return.

Each constant reads the warehouse tables registered as views under their
own names.  Tests run them in DuckDB and compare with the Spark operators.
"""

PAIR_SUMMARY_SQL = """
WITH flown AS (
  SELECT flight_id, count(total_delay) AS n, sum(total_delay) AS minutes FROM flight_delays GROUP BY flight_id
), pooled AS (
  SELECT dep_airport_id, airline_id, sum(n) AS n, sum(minutes) AS minutes
  FROM flights JOIN flown USING (flight_id) WHERE n > 0 GROUP BY dep_airport_id, airline_id
)
SELECT origin.iata_code AS airport, origin.name AS airport_name, carrier.iata_code AS airline,
       carrier.name AS airline_name, CAST(n AS BIGINT) AS nb_vols, CAST(minutes AS DOUBLE) / n AS avg_delay
FROM pooled, airports AS origin, airlines AS carrier
WHERE origin.airport_id = dep_airport_id AND carrier.airline_id = pooled.airline_id AND carrier.name IS NOT NULL
"""

_PAIRS = f"WITH pairs AS ({PAIR_SUMMARY_SQL})"

LABEL_PAIRS_SQL = _PAIRS + """
SELECT airport, airline, airport_name || ' (' || airport || ')' AS airport_label,
       airline_name || ' (' || airline || ')' AS airline_label, nb_vols, avg_delay
FROM pairs
"""

_LABELLED = f"WITH labelled AS ({LABEL_PAIRS_SQL})"

SEARCH_AIRLINES_SQL = _LABELLED + """
SELECT DISTINCT airline_label FROM labelled
WHERE airline_label IS NOT NULL AND contains(lower(airline_label), lower('air'))
"""

FILTER_PAIRS_SQL = _LABELLED + """
SELECT * FROM labelled
WHERE airport_label IS NOT NULL AND airline_label IS NOT NULL AND avg_delay BETWEEN 20 AND 60
"""

_DEFAULT = _LABELLED + """, filtered AS (
  SELECT * FROM labelled WHERE airport_label IS NOT NULL AND airline_label IS NOT NULL
)"""

KPIS_SQL = _DEFAULT + """
SELECT CAST(count(DISTINCT airport) AS BIGINT) AS n_airports, CAST(count(DISTINCT airline) AS BIGINT) AS n_airlines,
       CAST(coalesce(sum(nb_vols), 0) AS BIGINT) AS n_departures,
       CAST(coalesce(round_even(avg(avg_delay), 1), 0.0) AS DOUBLE) AS mean_delay
FROM filtered
"""

DELAY_BY_AIRPORT_SQL = _DEFAULT + """
SELECT airport, avg(avg_delay) AS avg_delay, CAST(sum(nb_vols) AS BIGINT) AS nb_vols
FROM filtered GROUP BY airport
"""

DELAY_BY_AIRLINE_SQL = _DEFAULT + """
SELECT airline, avg(avg_delay) AS avg_delay, CAST(sum(nb_vols) AS BIGINT) AS nb_vols
FROM filtered GROUP BY airline
"""

RANK_AIRPORTS_SQL = _DEFAULT + """
SELECT CAST(row_number() OVER (ORDER BY avg_delay DESC, airport) AS INTEGER) AS rank, airport, avg_delay, nb_vols
FROM (SELECT airport, avg(avg_delay) AS avg_delay, CAST(sum(nb_vols) AS BIGINT) AS nb_vols
      FROM filtered GROUP BY airport)
"""

RANK_AIRLINES_SQL = _DEFAULT + """
SELECT CAST(row_number() OVER (ORDER BY avg_delay DESC, airline) AS INTEGER) AS rank, airline, avg_delay, nb_vols
FROM (SELECT airline, avg(avg_delay) AS avg_delay, CAST(sum(nb_vols) AS BIGINT) AS nb_vols
      FROM filtered GROUP BY airline)
"""

DELAY_MATRIX_SQL = _DEFAULT + """
SELECT ap.airport, al.airline, f.avg_delay
FROM (SELECT DISTINCT airport FROM filtered) ap
CROSS JOIN (SELECT DISTINCT airline FROM filtered) al
LEFT JOIN filtered f ON f.airport = ap.airport AND f.airline = al.airline
"""

WORST_PAIRS_SQL = _DEFAULT + """
SELECT CAST(row_number() OVER (ORDER BY avg_delay DESC, airport, airline) AS INTEGER) AS rank,
       airport, airline, nb_vols, avg_delay
FROM filtered ORDER BY avg_delay DESC, airport, airline LIMIT 10
"""

DELAY_DETAIL_SQL = """
WITH served AS (
  SELECT flight_id, (SELECT iata_code FROM airports WHERE airport_id = dep_airport_id) AS airport,
         (SELECT iata_code FROM airlines WHERE airlines.airline_id = flights.airline_id AND name IS NOT NULL) AS airline
  FROM flights
)
SELECT airport, airline, CAST(hour(dep_time_utc AT TIME ZONE 'UTC') AS INTEGER) AS dep_hour,
       CAST(total_delay AS INTEGER) AS delay
FROM served JOIN flight_delays USING (flight_id)
WHERE airport IS NOT NULL AND airline IS NOT NULL AND total_delay IS NOT NULL
"""

FILTER_DETAIL_SQL = f"WITH detail AS ({DELAY_DETAIL_SQL}), fp AS ({FILTER_PAIRS_SQL})" + """
SELECT * FROM detail
WHERE airport IN (SELECT airport FROM fp) AND airline IN (SELECT airline FROM fp)
"""

DELAY_BY_HOUR_SQL = f"WITH fd AS ({FILTER_DETAIL_SQL})" + """
SELECT dep_hour, avg(delay) AS delay FROM fd GROUP BY dep_hour
"""

FILTER_OPTIONS_SQL = _LABELLED + """
SELECT DISTINCT kind, value FROM (
  SELECT 'airport_label' AS kind, airport_label AS value FROM labelled
  UNION ALL SELECT 'airline_label', airline_label FROM labelled
  UNION ALL SELECT 'airline_code', airline FROM labelled
  UNION ALL SELECT 'airport_code', airport FROM labelled
) WHERE value IS NOT NULL
"""

DELAY_BOUNDS_SQL = _PAIRS + """
SELECT min(avg_delay) AS lo, max(avg_delay) AS hi FROM pairs
"""
