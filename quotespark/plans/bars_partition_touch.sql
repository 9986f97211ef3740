-- Accepted keys per date against the stored bars.
WITH accepted AS (
  SELECT DISTINCT ticker, CASE WHEN regexp_full_match(bar_start, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}') THEN try_strptime(bar_start, '%Y-%m-%d %H:%M:%S%z') END AS datetime
  FROM bar_landings WHERE ticker IN (SELECT asset_id FROM asset_universe WHERE feed = 'bars')
), rows AS (
  SELECT (datetime AT TIME ZONE 'UTC')::DATE AS day, s.ticker IS NOT NULL AS stored, a.ticker IS NOT NULL AS landed
  FROM stored_bars s FULL JOIN (SELECT * FROM accepted WHERE datetime IS NOT NULL) a USING (ticker, datetime)
)
SELECT day, count(*) FILTER (stored) AS rows_before, count(*) FILTER (landed AND NOT stored) AS keys_inserted, count(*) FILTER (landed AND stored) AS keys_updated,
       count(*) AS rows_after, bool_or(landed) AS rewritten
FROM rows GROUP BY day
