-- Mart labels outside the accepted three, with their row counts.
SELECT day_type, count(*) AS n FROM (
WITH p AS (
  SELECT ticker, datetime,
         CASE WHEN isfinite(open) THEN (CASE WHEN open = 0 THEN '0' ELSE (CASE WHEN open < 0 THEN '-' ELSE '' END) || left((left(replace(split_part(printf('%.30e', abs(open)), 'e', 1), '.', ''), 15)::HUGEINT + (substr(replace(split_part(printf('%.30e', abs(open)), 'e', 1), '.', ''), 16, 1)::INT >= 5)::INT)::VARCHAR, 1) || '.' || substr((left(replace(split_part(printf('%.30e', abs(open)), 'e', 1), '.', ''), 15)::HUGEINT + (substr(replace(split_part(printf('%.30e', abs(open)), 'e', 1), '.', ''), 16, 1)::INT >= 5)::INT)::VARCHAR, 2) || 'e' || (split_part(printf('%.30e', abs(open)), 'e', 2)::INT - 15 + length((left(replace(split_part(printf('%.30e', abs(open)), 'e', 1), '.', ''), 15)::HUGEINT + (substr(replace(split_part(printf('%.30e', abs(open)), 'e', 1), '.', ''), 16, 1)::INT >= 5)::INT)::VARCHAR))::VARCHAR END)::DECIMAL(28,18) END AS open,
         CASE WHEN isfinite(close) THEN (CASE WHEN close = 0 THEN '0' ELSE (CASE WHEN close < 0 THEN '-' ELSE '' END) || left((left(replace(split_part(printf('%.30e', abs(close)), 'e', 1), '.', ''), 15)::HUGEINT + (substr(replace(split_part(printf('%.30e', abs(close)), 'e', 1), '.', ''), 16, 1)::INT >= 5)::INT)::VARCHAR, 1) || '.' || substr((left(replace(split_part(printf('%.30e', abs(close)), 'e', 1), '.', ''), 15)::HUGEINT + (substr(replace(split_part(printf('%.30e', abs(close)), 'e', 1), '.', ''), 16, 1)::INT >= 5)::INT)::VARCHAR, 2) || 'e' || (split_part(printf('%.30e', abs(close)), 'e', 2)::INT - 15 + length((left(replace(split_part(printf('%.30e', abs(close)), 'e', 1), '.', ''), 15)::HUGEINT + (substr(replace(split_part(printf('%.30e', abs(close)), 'e', 1), '.', ''), 16, 1)::INT >= 5)::INT)::VARCHAR))::VARCHAR END)::DECIMAL(28,18) END AS close
  FROM stored_bars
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
FROM r
) mart
WHERE day_type IS NOT NULL AND day_type NOT IN ('Alta', 'Queda', 'Estável')
GROUP BY day_type
