-- Universe assets that no accepted landing covers.
WITH covered_bars AS (
  SELECT DISTINCT ticker FROM bar_landings WHERE CASE WHEN regexp_full_match(bar_start, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}') THEN try_strptime(bar_start, '%Y-%m-%d %H:%M:%S%z') END IS NOT NULL
), accepted AS (
  SELECT DISTINCT seq, body FROM snapshot_responses WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND NOT EXISTS (SELECT 1 FROM json_each(body) e WHERE e.type <> 'OBJECT')
), covered_coins AS (
  SELECT DISTINCT e.key AS coin_id FROM accepted a, json_each(a.body) e
)
SELECT feed, asset_id FROM asset_universe
WHERE (feed = 'bars' AND asset_id NOT IN (SELECT ticker FROM covered_bars WHERE ticker IS NOT NULL))
   OR (feed = 'snapshots' AND asset_id NOT IN (SELECT coin_id FROM covered_coins))
