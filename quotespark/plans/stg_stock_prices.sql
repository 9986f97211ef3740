-- Stored bars with prices at 15 significant digits (halves up, from a 31-digit rendering), then 18 places; NaN and infinities as NULL.
SELECT datetime,
       CASE WHEN isfinite(open) THEN (CASE WHEN open = 0 THEN '0' ELSE (CASE WHEN open < 0 THEN '-' ELSE '' END) || left((left(replace(split_part(printf('%.30e', abs(open)), 'e', 1), '.', ''), 15)::HUGEINT + (substr(replace(split_part(printf('%.30e', abs(open)), 'e', 1), '.', ''), 16, 1)::INT >= 5)::INT)::VARCHAR, 1) || '.' || substr((left(replace(split_part(printf('%.30e', abs(open)), 'e', 1), '.', ''), 15)::HUGEINT + (substr(replace(split_part(printf('%.30e', abs(open)), 'e', 1), '.', ''), 16, 1)::INT >= 5)::INT)::VARCHAR, 2) || 'e' || (split_part(printf('%.30e', abs(open)), 'e', 2)::INT - 15 + length((left(replace(split_part(printf('%.30e', abs(open)), 'e', 1), '.', ''), 15)::HUGEINT + (substr(replace(split_part(printf('%.30e', abs(open)), 'e', 1), '.', ''), 16, 1)::INT >= 5)::INT)::VARCHAR))::VARCHAR END)::DECIMAL(28,18) END AS open,
       CASE WHEN isfinite(high) THEN (CASE WHEN high = 0 THEN '0' ELSE (CASE WHEN high < 0 THEN '-' ELSE '' END) || left((left(replace(split_part(printf('%.30e', abs(high)), 'e', 1), '.', ''), 15)::HUGEINT + (substr(replace(split_part(printf('%.30e', abs(high)), 'e', 1), '.', ''), 16, 1)::INT >= 5)::INT)::VARCHAR, 1) || '.' || substr((left(replace(split_part(printf('%.30e', abs(high)), 'e', 1), '.', ''), 15)::HUGEINT + (substr(replace(split_part(printf('%.30e', abs(high)), 'e', 1), '.', ''), 16, 1)::INT >= 5)::INT)::VARCHAR, 2) || 'e' || (split_part(printf('%.30e', abs(high)), 'e', 2)::INT - 15 + length((left(replace(split_part(printf('%.30e', abs(high)), 'e', 1), '.', ''), 15)::HUGEINT + (substr(replace(split_part(printf('%.30e', abs(high)), 'e', 1), '.', ''), 16, 1)::INT >= 5)::INT)::VARCHAR))::VARCHAR END)::DECIMAL(28,18) END AS high,
       CASE WHEN isfinite(low) THEN (CASE WHEN low = 0 THEN '0' ELSE (CASE WHEN low < 0 THEN '-' ELSE '' END) || left((left(replace(split_part(printf('%.30e', abs(low)), 'e', 1), '.', ''), 15)::HUGEINT + (substr(replace(split_part(printf('%.30e', abs(low)), 'e', 1), '.', ''), 16, 1)::INT >= 5)::INT)::VARCHAR, 1) || '.' || substr((left(replace(split_part(printf('%.30e', abs(low)), 'e', 1), '.', ''), 15)::HUGEINT + (substr(replace(split_part(printf('%.30e', abs(low)), 'e', 1), '.', ''), 16, 1)::INT >= 5)::INT)::VARCHAR, 2) || 'e' || (split_part(printf('%.30e', abs(low)), 'e', 2)::INT - 15 + length((left(replace(split_part(printf('%.30e', abs(low)), 'e', 1), '.', ''), 15)::HUGEINT + (substr(replace(split_part(printf('%.30e', abs(low)), 'e', 1), '.', ''), 16, 1)::INT >= 5)::INT)::VARCHAR))::VARCHAR END)::DECIMAL(28,18) END AS low,
       CASE WHEN isfinite(close) THEN (CASE WHEN close = 0 THEN '0' ELSE (CASE WHEN close < 0 THEN '-' ELSE '' END) || left((left(replace(split_part(printf('%.30e', abs(close)), 'e', 1), '.', ''), 15)::HUGEINT + (substr(replace(split_part(printf('%.30e', abs(close)), 'e', 1), '.', ''), 16, 1)::INT >= 5)::INT)::VARCHAR, 1) || '.' || substr((left(replace(split_part(printf('%.30e', abs(close)), 'e', 1), '.', ''), 15)::HUGEINT + (substr(replace(split_part(printf('%.30e', abs(close)), 'e', 1), '.', ''), 16, 1)::INT >= 5)::INT)::VARCHAR, 2) || 'e' || (split_part(printf('%.30e', abs(close)), 'e', 2)::INT - 15 + length((left(replace(split_part(printf('%.30e', abs(close)), 'e', 1), '.', ''), 15)::HUGEINT + (substr(replace(split_part(printf('%.30e', abs(close)), 'e', 1), '.', ''), 16, 1)::INT >= 5)::INT)::VARCHAR))::VARCHAR END)::DECIMAL(28,18) END AS close,
       volume,
       CASE WHEN isfinite(dividends) THEN (CASE WHEN dividends = 0 THEN '0' ELSE (CASE WHEN dividends < 0 THEN '-' ELSE '' END) || left((left(replace(split_part(printf('%.30e', abs(dividends)), 'e', 1), '.', ''), 15)::HUGEINT + (substr(replace(split_part(printf('%.30e', abs(dividends)), 'e', 1), '.', ''), 16, 1)::INT >= 5)::INT)::VARCHAR, 1) || '.' || substr((left(replace(split_part(printf('%.30e', abs(dividends)), 'e', 1), '.', ''), 15)::HUGEINT + (substr(replace(split_part(printf('%.30e', abs(dividends)), 'e', 1), '.', ''), 16, 1)::INT >= 5)::INT)::VARCHAR, 2) || 'e' || (split_part(printf('%.30e', abs(dividends)), 'e', 2)::INT - 15 + length((left(replace(split_part(printf('%.30e', abs(dividends)), 'e', 1), '.', ''), 15)::HUGEINT + (substr(replace(split_part(printf('%.30e', abs(dividends)), 'e', 1), '.', ''), 16, 1)::INT >= 5)::INT)::VARCHAR))::VARCHAR END)::DECIMAL(28,18) END AS dividends,
       CASE WHEN isfinite(stock_splits) THEN (CASE WHEN stock_splits = 0 THEN '0' ELSE (CASE WHEN stock_splits < 0 THEN '-' ELSE '' END) || left((left(replace(split_part(printf('%.30e', abs(stock_splits)), 'e', 1), '.', ''), 15)::HUGEINT + (substr(replace(split_part(printf('%.30e', abs(stock_splits)), 'e', 1), '.', ''), 16, 1)::INT >= 5)::INT)::VARCHAR, 1) || '.' || substr((left(replace(split_part(printf('%.30e', abs(stock_splits)), 'e', 1), '.', ''), 15)::HUGEINT + (substr(replace(split_part(printf('%.30e', abs(stock_splits)), 'e', 1), '.', ''), 16, 1)::INT >= 5)::INT)::VARCHAR, 2) || 'e' || (split_part(printf('%.30e', abs(stock_splits)), 'e', 2)::INT - 15 + length((left(replace(split_part(printf('%.30e', abs(stock_splits)), 'e', 1), '.', ''), 15)::HUGEINT + (substr(replace(split_part(printf('%.30e', abs(stock_splits)), 'e', 1), '.', ''), 16, 1)::INT >= 5)::INT)::VARCHAR))::VARCHAR END)::DECIMAL(28,18) END AS stock_splits,
       ticker,
       CASE WHEN isfinite(capital_gains) THEN (CASE WHEN capital_gains = 0 THEN '0' ELSE (CASE WHEN capital_gains < 0 THEN '-' ELSE '' END) || left((left(replace(split_part(printf('%.30e', abs(capital_gains)), 'e', 1), '.', ''), 15)::HUGEINT + (substr(replace(split_part(printf('%.30e', abs(capital_gains)), 'e', 1), '.', ''), 16, 1)::INT >= 5)::INT)::VARCHAR, 1) || '.' || substr((left(replace(split_part(printf('%.30e', abs(capital_gains)), 'e', 1), '.', ''), 15)::HUGEINT + (substr(replace(split_part(printf('%.30e', abs(capital_gains)), 'e', 1), '.', ''), 16, 1)::INT >= 5)::INT)::VARCHAR, 2) || 'e' || (split_part(printf('%.30e', abs(capital_gains)), 'e', 2)::INT - 15 + length((left(replace(split_part(printf('%.30e', abs(capital_gains)), 'e', 1), '.', ''), 15)::HUGEINT + (substr(replace(split_part(printf('%.30e', abs(capital_gains)), 'e', 1), '.', ''), 16, 1)::INT >= 5)::INT)::VARCHAR))::VARCHAR END)::DECIMAL(28,18) END AS capital_gains
FROM stored_bars
