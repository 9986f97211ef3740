-- over: ingest_snapshots
-- Hours missing between two covered hours of a coin.
WITH hours AS (
  SELECT DISTINCT coin_id, date_trunc('hour', datetime) AS hour FROM ingest_snapshots
), pairs AS (
  SELECT coin_id, hour, lag(hour) OVER (PARTITION BY coin_id ORDER BY hour) AS before FROM hours
)
SELECT coin_id, before + INTERVAL 1 HOUR AS first_hour, hour - INTERVAL 1 HOUR AS last_hour, date_diff('hour', before, hour) - 1 AS n_hours
FROM pairs WHERE date_diff('hour', before, hour) > 1
