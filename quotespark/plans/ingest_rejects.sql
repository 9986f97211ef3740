-- Rejected landings of both feeds with the first reason that applies.
WITH bars AS (
  SELECT DISTINCT seq, ticker, CASE WHEN regexp_full_match(bar_start, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}') THEN try_strptime(bar_start, '%Y-%m-%d %H:%M:%S%z') END AS datetime FROM bar_landings
), snaps AS (
  SELECT DISTINCT seq, status FROM snapshot_responses
), accepted AS (
  SELECT DISTINCT seq FROM snapshot_responses
  WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND NOT EXISTS (SELECT 1 FROM json_each(body) e WHERE e.type <> 'OBJECT')
)
SELECT 'bars' AS feed, seq,
       CASE WHEN ticker IS NULL THEN 'null_ticker'
            WHEN datetime IS NULL THEN 'bad_datetime'
            ELSE 'unknown_asset' END AS reason
FROM bars
WHERE ticker IS NULL OR datetime IS NULL
   OR ticker NOT IN (SELECT asset_id FROM asset_universe WHERE feed = 'bars')
UNION ALL
SELECT 'snapshots', seq,
       CASE WHEN status IS NULL THEN 'transport'
            WHEN status <> 200 THEN 'http_status'
            ELSE 'bad_payload' END
FROM snaps
WHERE seq NOT IN (SELECT seq FROM accepted)
