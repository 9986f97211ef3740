-- over: stg_stock_prices
-- Daily bars from the staged hourly ones; the change against the row before in whole hundredths of a percent.
WITH days AS (
  SELECT ticker, (datetime AT TIME ZONE 'UTC')::DATE AS day,
         arg_min(open, datetime) FILTER (open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
         arg_max(close, datetime) FILTER (close IS NOT NULL) AS close, sum(volume)::BIGINT AS volume
  FROM stg_stock_prices GROUP BY ALL
), framed AS (
  SELECT *, lag(close) OVER w AS before, avg(close) OVER (w ROWS 6 PRECEDING) AS ma_7d, avg(close) OVER (w ROWS 29 PRECEDING) AS ma_30d
  FROM days WINDOW w AS (PARTITION BY ticker ORDER BY day)
), units AS (
  SELECT *, replace((close - before)::DECIMAL(38,18)::VARCHAR, '.', '')::HUGEINT AS n, replace(before::DECIMAL(38,18)::VARCHAR, '.', '')::HUGEINT AS d FROM framed
)
SELECT ticker, day, open, high, low, close, volume,
       CASE WHEN d = 0 THEN error('zero previous close') ELSE ((sign(n) * sign(d) * ((20000 * abs(n) + abs(d)) // (2 * abs(d))))::DECIMAL(38,0) * 0.01)::DECIMAL(20,2) END AS var_vs_yesterday,
       ma_7d, ma_30d
FROM units
