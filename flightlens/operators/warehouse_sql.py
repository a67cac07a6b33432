"""SQL (DuckDB dialect) stating what the warehouse audits return."""

AUDIT_CONSTRAINTS_SQL = """
WITH
ap_pk AS (SELECT coalesce(sum(c), 0) v FROM (SELECT count(*) c FROM airports WHERE airport_id IS NOT NULL GROUP BY airport_id HAVING count(*) > 1)),
ap_u AS (SELECT coalesce(sum(c), 0) v FROM (SELECT count(*) c FROM airports WHERE iata_code IS NOT NULL GROUP BY iata_code HAVING count(*) > 1)),
al_pk AS (SELECT coalesce(sum(c), 0) v FROM (SELECT count(*) c FROM airlines WHERE airline_id IS NOT NULL GROUP BY airline_id HAVING count(*) > 1)),
al_u AS (SELECT coalesce(sum(c), 0) v FROM (SELECT count(*) c FROM airlines WHERE iata_code IS NOT NULL GROUP BY iata_code HAVING count(*) > 1)),
fl_pk AS (SELECT coalesce(sum(c), 0) v FROM (SELECT count(*) c FROM flights WHERE flight_id IS NOT NULL GROUP BY flight_id HAVING count(*) > 1)),
fd_pk AS (SELECT coalesce(sum(c), 0) v FROM (SELECT count(*) c FROM flight_delays WHERE delay_id IS NOT NULL GROUP BY delay_id HAVING count(*) > 1)),
fd_u AS (SELECT coalesce(sum(c), 0) v FROM (SELECT count(*) c FROM flight_delays WHERE flight_id IS NOT NULL AND dep_time_utc IS NOT NULL GROUP BY flight_id, dep_time_utc HAVING count(*) > 1))
SELECT * FROM (
  SELECT 'airports' AS table_name, 'pk' AS rule, (SELECT v FROM ap_pk) AS violations
  UNION ALL SELECT 'airports', 'unique_iata', (SELECT v FROM ap_u)
  UNION ALL SELECT 'airports', 'not_null_iata', (SELECT count(*) FROM airports WHERE iata_code IS NULL)
  UNION ALL SELECT 'airlines', 'pk', (SELECT v FROM al_pk)
  UNION ALL SELECT 'airlines', 'unique_iata', (SELECT v FROM al_u)
  UNION ALL SELECT 'airlines', 'not_null_iata', (SELECT count(*) FROM airlines WHERE iata_code IS NULL)
  UNION ALL SELECT 'flights', 'pk', (SELECT v FROM fl_pk)
  UNION ALL SELECT 'flights', 'fk_airline', (SELECT count(*) FROM flights f WHERE airline_id IS NOT NULL AND airline_id NOT IN (SELECT airline_id FROM airlines WHERE airline_id IS NOT NULL))
  UNION ALL SELECT 'flights', 'fk_dep_airport', (SELECT count(*) FROM flights f WHERE dep_airport_id IS NOT NULL AND dep_airport_id NOT IN (SELECT airport_id FROM airports WHERE airport_id IS NOT NULL))
  UNION ALL SELECT 'flights', 'fk_arr_airport', (SELECT count(*) FROM flights f WHERE arr_airport_id IS NOT NULL AND arr_airport_id NOT IN (SELECT airport_id FROM airports WHERE airport_id IS NOT NULL))
  UNION ALL SELECT 'flight_delays', 'pk', (SELECT v FROM fd_pk)
  UNION ALL SELECT 'flight_delays', 'not_null_flight_id', (SELECT count(*) FROM flight_delays WHERE flight_id IS NULL)
  UNION ALL SELECT 'flight_delays', 'unique_flight_departure', (SELECT v FROM fd_u)
  UNION ALL SELECT 'flight_delays', 'fk_flight', (SELECT count(*) FROM flight_delays WHERE flight_id IS NOT NULL AND flight_id NOT IN (SELECT flight_id FROM flights WHERE flight_id IS NOT NULL))
)
"""

DUPLICATE_FLIGHT_KEYS_SQL = """
WITH g AS (
  SELECT flight_iata, dep_airport_id, arr_airport_id, count(*) AS n_flights
  FROM flights GROUP BY flight_iata, dep_airport_id, arr_airport_id HAVING count(*) > 1
)
SELECT g.flight_iata, g.dep_airport_id, g.arr_airport_id, CAST(g.n_flights AS BIGINT) AS n_flights,
       CAST((SELECT count(*) FROM flight_delays fd JOIN flights f ON f.flight_id = fd.flight_id
             WHERE f.flight_iata IS NOT DISTINCT FROM g.flight_iata
               AND f.dep_airport_id IS NOT DISTINCT FROM g.dep_airport_id
               AND f.arr_airport_id IS NOT DISTINCT FROM g.arr_airport_id) AS BIGINT) AS n_facts
FROM g
"""
