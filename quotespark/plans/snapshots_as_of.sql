-- The snapshot table after loading only responses fetched up to 2024-03-10 12:00 UTC.
WITH accepted AS (
  SELECT DISTINCT seq, fetched_at, body FROM snapshot_responses
  WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND NOT EXISTS (SELECT 1 FROM json_each(body) e WHERE e.type <> 'OBJECT') AND fetched_at <= TIMESTAMPTZ '2024-03-10 12:00:00+00'
), entries AS (
  SELECT a.seq, e.key AS coin_id, date_trunc('hour', a.fetched_at) AS datetime,
         json_extract(e.value, '$.usd')::DOUBLE AS price_usd,
         json_extract(e.value, '$.usd_market_cap')::DOUBLE AS market_cap_usd,
         json_extract(e.value, '$.usd_24h_vol')::DOUBLE AS vol_24h_usd
  FROM accepted a, json_each(a.body) e
  QUALIFY row_number() OVER (PARTITION BY a.seq, e.key ORDER BY e.rowid DESC) = 1
), winners AS (
  SELECT * FROM entries
  QUALIFY row_number() OVER (PARTITION BY coin_id, datetime ORDER BY seq DESC) = 1
)
SELECT coin_id, datetime, price_usd, market_cap_usd, vol_24h_usd FROM winners
UNION ALL
SELECT s.coin_id, s.datetime, s.price_usd, s.market_cap_usd, s.vol_24h_usd
FROM stored_snapshots s
WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.coin_id = s.coin_id AND w.datetime = s.datetime)
