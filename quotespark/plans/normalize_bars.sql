-- Distinct landings with a ticker and a parseable start, as instants, NaN as NULL.
WITH t AS (
  SELECT DISTINCT seq, fetched_at, ticker, CASE WHEN regexp_full_match(bar_start, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}') THEN try_strptime(bar_start, '%Y-%m-%d %H:%M:%S%z') END AS datetime,
         open, high, low, close, volume, dividends, stock_splits, capital_gains
  FROM bar_landings
)
SELECT seq, fetched_at, ticker, datetime,
       CASE WHEN NOT isnan(open) THEN open END AS open,
       CASE WHEN NOT isnan(high) THEN high END AS high,
       CASE WHEN NOT isnan(low) THEN low END AS low,
       CASE WHEN NOT isnan(close) THEN close END AS close,
       volume,
       CASE WHEN NOT isnan(dividends) THEN dividends END AS dividends,
       CASE WHEN NOT isnan(stock_splits) THEN stock_splits END AS stock_splits,
       CASE WHEN NOT isnan(capital_gains) THEN capital_gains END AS capital_gains
FROM t
WHERE ticker IS NOT NULL AND datetime IS NOT NULL
