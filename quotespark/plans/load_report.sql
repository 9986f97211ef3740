-- Per feed and hourly run: landings read and rejected, keys written, inserted and updated.
WITH b AS (
  SELECT DISTINCT seq, fetched_at, ticker, CASE WHEN regexp_full_match(bar_start, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}') THEN try_strptime(bar_start, '%Y-%m-%d %H:%M:%S%z') END AS datetime FROM bar_landings
), br AS (
  SELECT seq, ticker, datetime, date_trunc('hour', fetched_at) AS run_hour,
         coalesce(ticker IS NULL OR datetime IS NULL
                  OR ticker NOT IN (SELECT asset_id FROM asset_universe WHERE feed = 'bars'), true) AS rej
  FROM b
), bk AS (
  SELECT DISTINCT run_hour, ticker, datetime FROM br WHERE NOT rej
), bfresh AS (
  SELECT ticker, datetime, min(run_hour) AS first_run FROM bk f
  WHERE NOT EXISTS (SELECT 1 FROM stored_bars s WHERE s.ticker = f.ticker AND s.datetime = f.datetime)
  GROUP BY 1, 2
), bw AS (
  SELECT k.run_hour, count(*) AS kw, count(*) FILTER (WHERE f.first_run = k.run_hour) AS ki
  FROM bk k LEFT JOIN bfresh f ON f.ticker = k.ticker AND f.datetime = k.datetime GROUP BY 1
), bi AS (
  SELECT run_hour, count(*) AS rows_in, count(*) FILTER (WHERE rej) AS rows_rejected FROM br GROUP BY 1
), accepted AS (
  SELECT DISTINCT seq, fetched_at, body FROM snapshot_responses
  WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND NOT EXISTS (SELECT 1 FROM json_each(body) e WHERE e.type <> 'OBJECT')
), sk AS (
  SELECT DISTINCT date_trunc('hour', a.fetched_at) AS run_hour, e.key AS coin_id FROM accepted a, json_each(a.body) e
), sfresh AS (
  SELECT coin_id, run_hour AS datetime, min(run_hour) AS first_run FROM sk f
  WHERE NOT EXISTS (SELECT 1 FROM stored_snapshots s WHERE s.coin_id = f.coin_id AND s.datetime = f.run_hour)
  GROUP BY 1, 2
), sw AS (
  SELECT k.run_hour, count(*) AS kw, count(*) FILTER (WHERE f.first_run = k.run_hour) AS ki
  FROM sk k LEFT JOIN sfresh f ON f.coin_id = k.coin_id AND f.datetime = k.run_hour GROUP BY 1
), si AS (
  SELECT date_trunc('hour', fetched_at) AS run_hour, count(*) AS rows_in,
         count(*) FILTER (WHERE seq NOT IN (SELECT seq FROM accepted)) AS rows_rejected
  FROM (SELECT DISTINCT seq, fetched_at FROM snapshot_responses) GROUP BY 1
)
SELECT 'bars' AS feed, bi.run_hour, rows_in, rows_rejected,
       coalesce(kw, 0) AS keys_written, coalesce(ki, 0) AS keys_inserted, coalesce(kw, 0) - coalesce(ki, 0) AS keys_updated
FROM bi LEFT JOIN bw ON bw.run_hour = bi.run_hour
UNION ALL
SELECT 'snapshots', si.run_hour, rows_in, rows_rejected, coalesce(kw, 0), coalesce(ki, 0), coalesce(kw, 0) - coalesce(ki, 0)
FROM si LEFT JOIN sw ON sw.run_hour = si.run_hour
