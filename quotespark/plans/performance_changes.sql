-- over: mart_daily_performance, refreshed_daily_performance
-- Rows of the mart after the load that were absent or different before.
SELECT n.ticker, n.datetime, CASE WHEN o.ticker IS NULL THEN 'new' ELSE 'changed' END AS change,
       n.open, n.close, n.pct_change, n.day_type, n.var_vs_yesterday, n.ma_7d, n.ma_30d
FROM refreshed_daily_performance n LEFT JOIN mart_daily_performance o USING (ticker, datetime)
WHERE o.ticker IS NULL OR (n.open, n.close, n.pct_change, n.day_type, n.var_vs_yesterday) IS DISTINCT FROM (o.open, o.close, o.pct_change, o.day_type, o.var_vs_yesterday)
   OR (n.ma_7d IS NULL) <> (o.ma_7d IS NULL) OR abs(n.ma_7d - o.ma_7d) > 1e-12 * abs(o.ma_7d)
   OR (n.ma_30d IS NULL) <> (o.ma_30d IS NULL) OR abs(n.ma_30d - o.ma_30d) > 1e-12 * abs(o.ma_30d)
