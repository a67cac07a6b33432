"""SQL (DuckDB dialect) stating what the preparation of scoring requests returns."""

_TRIMMED = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def _int_text(c: str) -> str:
    s = _TRIMMED.format(c=c)
    return (f"CASE WHEN regexp_matches({s}, '^[+-]?[0-9]+(\\.0*)?$') "
            f"THEN TRY_CAST(regexp_replace({s}, '\\.0*$', '') AS INTEGER) END")


PREPARE_SCORING_INPUT_SQL = f"""
WITH p AS (
  SELECT request_id,
         upper({_TRIMMED.format(c='airline')}) AS airline,
         upper({_TRIMMED.format(c='origin_airport')}) AS origin_airport,
         upper({_TRIMMED.format(c='destination_airport')}) AS destination_airport,
         {_int_text('scheduled_dep_hour')} AS scheduled_dep_hour,
         {_int_text('day_of_week')} AS day_of_week,
         {_int_text('month')} AS month,
         {_int_text('duration')} AS duration
  FROM score_requests
)
SELECT *, coalesce(scheduled_dep_hour BETWEEN 0 AND 23 AND day_of_week BETWEEN 0 AND 6
                   AND month BETWEEN 1 AND 12 AND duration BETWEEN 1 AND 2000, false) AS is_valid
FROM p
"""
