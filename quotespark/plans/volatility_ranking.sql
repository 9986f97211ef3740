-- Tickers ranked by volatility, equal values sharing a rank.
WITH p AS (
  SELECT ticker,
         CASE WHEN isfinite(open) THEN (CASE WHEN open = 0 THEN '0' ELSE (CASE WHEN open < 0 THEN '-' ELSE '' END) || left((left(replace(split_part(printf('%.30e', abs(open)), 'e', 1), '.', ''), 15)::HUGEINT + (substr(replace(split_part(printf('%.30e', abs(open)), 'e', 1), '.', ''), 16, 1)::INT >= 5)::INT)::VARCHAR, 1) || '.' || substr((left(replace(split_part(printf('%.30e', abs(open)), 'e', 1), '.', ''), 15)::HUGEINT + (substr(replace(split_part(printf('%.30e', abs(open)), 'e', 1), '.', ''), 16, 1)::INT >= 5)::INT)::VARCHAR, 2) || 'e' || (split_part(printf('%.30e', abs(open)), 'e', 2)::INT - 15 + length((left(replace(split_part(printf('%.30e', abs(open)), 'e', 1), '.', ''), 15)::HUGEINT + (substr(replace(split_part(printf('%.30e', abs(open)), 'e', 1), '.', ''), 16, 1)::INT >= 5)::INT)::VARCHAR))::VARCHAR END)::DECIMAL(28,18) END AS open,
         CASE WHEN isfinite(close) THEN (CASE WHEN close = 0 THEN '0' ELSE (CASE WHEN close < 0 THEN '-' ELSE '' END) || left((left(replace(split_part(printf('%.30e', abs(close)), 'e', 1), '.', ''), 15)::HUGEINT + (substr(replace(split_part(printf('%.30e', abs(close)), 'e', 1), '.', ''), 16, 1)::INT >= 5)::INT)::VARCHAR, 1) || '.' || substr((left(replace(split_part(printf('%.30e', abs(close)), 'e', 1), '.', ''), 15)::HUGEINT + (substr(replace(split_part(printf('%.30e', abs(close)), 'e', 1), '.', ''), 16, 1)::INT >= 5)::INT)::VARCHAR, 2) || 'e' || (split_part(printf('%.30e', abs(close)), 'e', 2)::INT - 15 + length((left(replace(split_part(printf('%.30e', abs(close)), 'e', 1), '.', ''), 15)::HUGEINT + (substr(replace(split_part(printf('%.30e', abs(close)), 'e', 1), '.', ''), 16, 1)::INT >= 5)::INT)::VARCHAR))::VARCHAR END)::DECIMAL(28,18) END AS close
  FROM stored_bars
  WHERE isfinite(open) AND isfinite(close)
), u AS (
  SELECT ticker,
         replace((close - open)::DECIMAL(38,18)::VARCHAR, '.', '')::HUGEINT AS n1,
         replace(open::DECIMAL(38,18)::VARCHAR, '.', '')::HUGEINT AS d1
  FROM p
), r AS (
  SELECT ticker,
         CASE WHEN d1 = 0 THEN error('zero open')
              ELSE ((sign(n1) * sign(d1) * ((20000 * abs(n1) + abs(d1)) // (2 * abs(d1))))::DECIMAL(38,0) * 0.01)::DECIMAL(20,2) END AS pct_change
  FROM u
), v AS (
  SELECT ticker, round(stddev_samp(pct_change::DOUBLE), 4) AS volatility_index
  FROM r GROUP BY ticker HAVING count(*) >= 2
)
SELECT ticker, volatility_index, (rank() OVER (ORDER BY volatility_index DESC))::INTEGER AS rank FROM v
