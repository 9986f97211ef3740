-- All landed bars, each landing once.
SELECT DISTINCT seq, fetched_at, ticker, bar_start, open, high, low, close, volume, dividends, stock_splits, capital_gains
FROM bar_landings
