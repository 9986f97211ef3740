-- The bar table after loading only landings fetched up to 2024-03-10 12:00 UTC.
WITH incoming AS (
  SELECT ticker, CASE WHEN regexp_full_match(bar_start, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}') THEN try_strptime(bar_start, '%Y-%m-%d %H:%M:%S%z') END AS datetime, seq,
         open, high, low, close, volume, dividends, stock_splits, capital_gains
  FROM bar_landings
  WHERE ticker IS NOT NULL AND ticker IN (SELECT asset_id FROM asset_universe WHERE feed = 'bars') AND fetched_at <= TIMESTAMPTZ '2024-03-10 12:00:00+00'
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
