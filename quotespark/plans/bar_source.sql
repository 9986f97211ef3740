-- Bars a fetch at 2024-03-20 00:00 UTC returns: the last 7 days per universe ticker, latest landing per key.
WITH t AS (
  SELECT *, CASE WHEN regexp_full_match(bar_start, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}') THEN try_strptime(bar_start, '%Y-%m-%d %H:%M:%S%z') END AS datetime
  FROM bar_landings
  WHERE fetched_at <= TIMESTAMPTZ '2024-03-20 00:00:00+00'
    AND ticker IN (SELECT asset_id FROM asset_universe WHERE feed = 'bars')
), k AS (
  SELECT * FROM t
  WHERE datetime > TIMESTAMPTZ '2024-03-13 00:00:00+00' AND datetime <= TIMESTAMPTZ '2024-03-20 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY ticker, datetime ORDER BY seq DESC) = 1
)
SELECT ticker, datetime,
       CASE WHEN NOT isnan(open) THEN open END AS open,
       CASE WHEN NOT isnan(high) THEN high END AS high,
       CASE WHEN NOT isnan(low) THEN low END AS low,
       CASE WHEN NOT isnan(close) THEN close END AS close,
       volume,
       CASE WHEN NOT isnan(dividends) THEN dividends END AS dividends,
       CASE WHEN NOT isnan(stock_splits) THEN stock_splits END AS stock_splits,
       CASE WHEN NOT isnan(capital_gains) THEN capital_gains END AS capital_gains,
       seq
FROM k
