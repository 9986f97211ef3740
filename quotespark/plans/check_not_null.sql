-- Landed bars with no ticker or no parseable bar time, one row per failing check.
WITH b AS (SELECT DISTINCT seq, ticker, CASE WHEN regexp_full_match(bar_start, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}') THEN try_strptime(bar_start, '%Y-%m-%d %H:%M:%S%z') END AS datetime FROM bar_landings)
SELECT 'not_null_ticker' AS "check", seq FROM b WHERE ticker IS NULL
UNION ALL
SELECT 'not_null_datetime', seq FROM b WHERE datetime IS NULL
