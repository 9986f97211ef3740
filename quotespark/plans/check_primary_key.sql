-- Keys of the loaded tables that are NULL in a part or held by several rows.
SELECT 'bars' AS relation, ticker AS asset_id, datetime, count(*) AS n FROM (
WITH incoming AS (
  SELECT ticker, CASE WHEN regexp_full_match(bar_start, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}') THEN try_strptime(bar_start, '%Y-%m-%d %H:%M:%S%z') END AS datetime, seq,
         open, high, low, close, volume, dividends, stock_splits, capital_gains
  FROM bar_landings
  WHERE ticker IS NOT NULL AND ticker IN (SELECT asset_id FROM asset_universe WHERE feed = 'bars')
), winners AS (
  SELECT * FROM incoming
  WHERE datetime IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker, datetime ORDER BY seq DESC) = 1
)
SELECT datetime,
       CASE WHEN NOT isnan(open) THEN open END AS open,
       CASE WHEN NOT isnan(high) THEN high END AS high,
       CASE WHEN NOT isnan(low) THEN low END AS low,
       CASE WHEN NOT isnan(close) THEN close END AS close,
       volume,
       CASE WHEN NOT isnan(dividends) THEN dividends END AS dividends,
       CASE WHEN NOT isnan(stock_splits) THEN stock_splits END AS stock_splits,
       ticker,
       CASE WHEN NOT isnan(capital_gains) THEN capital_gains END AS capital_gains
FROM winners
UNION ALL
SELECT s.datetime, s.open, s.high, s.low, s.close, s.volume, s.dividends, s.stock_splits, s.ticker, s.capital_gains
FROM stored_bars s
WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.ticker = s.ticker AND w.datetime = s.datetime)
) b
GROUP BY ticker, datetime HAVING ticker IS NULL OR datetime IS NULL OR count(*) > 1
UNION ALL
SELECT 'snapshots', coin_id, datetime, count(*) FROM (
WITH accepted AS (
  SELECT DISTINCT seq, fetched_at, body FROM snapshot_responses
  WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND NOT EXISTS (SELECT 1 FROM json_each(body) e WHERE e.type <> 'OBJECT') 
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
) s
GROUP BY coin_id, datetime HAVING coin_id IS NULL OR datetime IS NULL OR count(*) > 1
