"""SQL (DuckDB dialect) stating which hub lookups are stale."""

STALE_AIRPORTS_SQL = """
SELECT h.hub_code FROM hubs h
WHERE NOT EXISTS (
  SELECT 1 FROM airports_raw r
  WHERE r.iata_code = h.hub_code AND r.meta.collected_at IS NOT NULL
    AND r.meta.collected_at >= TIMESTAMPTZ '2026-04-05 00:00:00+00' - INTERVAL 24 HOUR
)
"""
