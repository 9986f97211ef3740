-- over: stg_stock_prices
-- The running peak of every close, then the deepest fall below it.
WITH closes AS (
  SELECT ticker, datetime, close FROM stg_stock_prices WHERE close > 0
), peaks AS (
  SELECT *, max(close) OVER (PARTITION BY ticker ORDER BY datetime) AS peak FROM closes
), troughs AS (
  SELECT * FROM peaks WHERE close < peak
  QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY close::DOUBLE / peak::DOUBLE, datetime) = 1
), units AS (
  SELECT t.ticker, (SELECT min(datetime) FROM closes c WHERE c.ticker = t.ticker AND c.close = t.peak) AS peak_at, peak AS peak_close, datetime AS trough_at, close AS trough_close,
         replace((close - peak)::DECIMAL(38,18)::VARCHAR, '.', '')::HUGEINT AS n, replace(peak::DECIMAL(38,18)::VARCHAR, '.', '')::HUGEINT AS d,
         (SELECT min(datetime) FROM closes c WHERE c.ticker = t.ticker AND c.datetime > t.datetime AND c.close >= t.peak) AS recovered_at
  FROM troughs t
)
SELECT ticker, peak_at, peak_close, trough_at, trough_close, (-((20000 * abs(n) + d) // (2 * d))::DECIMAL(38,0) * 0.01)::DECIMAL(20,2) AS drawdown_pct, recovered_at FROM units
