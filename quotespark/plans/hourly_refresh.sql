-- The four data checks over the refreshed bar table and its mart.
WITH bars AS (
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
), c AS (
  SELECT 0 AS pos, 'not_null_ticker' AS "check", (SELECT count(*) FROM bars WHERE ticker IS NULL) AS failures
  UNION ALL SELECT 1, 'not_null_datetime', (SELECT count(*) FROM bars WHERE datetime IS NULL)
  UNION ALL SELECT 2, 'accepted_values_day_type',
    (SELECT count(DISTINCT day_type) FROM (WITH p AS (
  SELECT ticker, datetime,
         CASE WHEN isfinite(open) THEN (CASE WHEN open = 0 THEN '0' ELSE (CASE WHEN open < 0 THEN '-' ELSE '' END) || left((left(replace(split_part(printf('%.30e', abs(open)), 'e', 1), '.', ''), 15)::HUGEINT + (substr(replace(split_part(printf('%.30e', abs(open)), 'e', 1), '.', ''), 16, 1)::INT >= 5)::INT)::VARCHAR, 1) || '.' || substr((left(replace(split_part(printf('%.30e', abs(open)), 'e', 1), '.', ''), 15)::HUGEINT + (substr(replace(split_part(printf('%.30e', abs(open)), 'e', 1), '.', ''), 16, 1)::INT >= 5)::INT)::VARCHAR, 2) || 'e' || (split_part(printf('%.30e', abs(open)), 'e', 2)::INT - 15 + length((left(replace(split_part(printf('%.30e', abs(open)), 'e', 1), '.', ''), 15)::HUGEINT + (substr(replace(split_part(printf('%.30e', abs(open)), 'e', 1), '.', ''), 16, 1)::INT >= 5)::INT)::VARCHAR))::VARCHAR END)::DECIMAL(28,18) END AS open,
         CASE WHEN isfinite(close) THEN (CASE WHEN close = 0 THEN '0' ELSE (CASE WHEN close < 0 THEN '-' ELSE '' END) || left((left(replace(split_part(printf('%.30e', abs(close)), 'e', 1), '.', ''), 15)::HUGEINT + (substr(replace(split_part(printf('%.30e', abs(close)), 'e', 1), '.', ''), 16, 1)::INT >= 5)::INT)::VARCHAR, 1) || '.' || substr((left(replace(split_part(printf('%.30e', abs(close)), 'e', 1), '.', ''), 15)::HUGEINT + (substr(replace(split_part(printf('%.30e', abs(close)), 'e', 1), '.', ''), 16, 1)::INT >= 5)::INT)::VARCHAR, 2) || 'e' || (split_part(printf('%.30e', abs(close)), 'e', 2)::INT - 15 + length((left(replace(split_part(printf('%.30e', abs(close)), 'e', 1), '.', ''), 15)::HUGEINT + (substr(replace(split_part(printf('%.30e', abs(close)), 'e', 1), '.', ''), 16, 1)::INT >= 5)::INT)::VARCHAR))::VARCHAR END)::DECIMAL(28,18) END AS close
  FROM bars
), w AS (
  SELECT *,
         lag(close) OVER (PARTITION BY ticker ORDER BY datetime) AS prev,
         avg(close) OVER (PARTITION BY ticker ORDER BY datetime ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS ma_7d,
         avg(close) OVER (PARTITION BY ticker ORDER BY datetime ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS ma_30d
  FROM p
), u AS (
  SELECT *,
         replace((close - open)::DECIMAL(38,18)::VARCHAR, '.', '')::HUGEINT AS n1,
         replace(open::DECIMAL(38,18)::VARCHAR, '.', '')::HUGEINT AS d1,
         replace((close - prev)::DECIMAL(38,18)::VARCHAR, '.', '')::HUGEINT AS n2,
         replace(prev::DECIMAL(38,18)::VARCHAR, '.', '')::HUGEINT AS d2
  FROM w
), r AS (
  SELECT ticker, datetime, open, close,
         CASE WHEN d1 = 0 THEN error('zero open')
              ELSE ((sign(n1) * sign(d1) * ((20000 * abs(n1) + abs(d1)) // (2 * abs(d1))))::DECIMAL(38,0) * 0.01)::DECIMAL(20,2) END AS pct_change,
         CASE WHEN d2 = 0 THEN error('zero previous close')
              ELSE ((sign(n2) * sign(d2) * ((20000 * abs(n2) + abs(d2)) // (2 * abs(d2))))::DECIMAL(38,0) * 0.01)::DECIMAL(20,2) END AS var_vs_yesterday,
         ma_7d::DOUBLE AS ma_7d, ma_30d::DOUBLE AS ma_30d
  FROM u
)
SELECT ticker, datetime, open, close, pct_change,
       CASE WHEN pct_change > 0 THEN 'Alta' WHEN pct_change < 0 THEN 'Queda' WHEN pct_change = 0 THEN 'Estável' END AS day_type,
       var_vs_yesterday, ma_7d, ma_30d
FROM r) mart
     WHERE day_type IS NOT NULL AND day_type NOT IN ('Alta', 'Queda', 'Estável'))
  UNION ALL SELECT 3, 'price_positive', (SELECT count(*) FROM bars WHERE close <= 0 AND NOT isnan(close))
)
SELECT "check", failures::BIGINT AS failures, failures = 0 AS passed FROM c ORDER BY pos
