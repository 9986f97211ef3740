-- Daily growth of each asset against its day before, averaged per market and chained.
WITH prices AS (
  SELECT u.asset_id, u.feed, u.market, datetime, close AS price FROM stored_bars JOIN asset_universe u ON u.asset_id = ticker AND u.feed = 'bars'
  UNION ALL
  SELECT u.asset_id, u.feed, u.market, datetime, price_usd FROM stored_snapshots JOIN asset_universe u ON u.asset_id = coin_id AND u.feed = 'snapshots'
), days AS (
  SELECT asset_id, feed, market, (datetime AT TIME ZONE 'UTC')::DATE AS day, arg_max(price, datetime) AS price FROM prices WHERE isfinite(price) AND price > 0 GROUP BY ALL
), growth AS (
  SELECT *, lag(price) OVER (PARTITION BY asset_id, feed ORDER BY day) AS before FROM days
), markets AS (
  SELECT market, day, count(*) AS n_assets, count(*) FILTER (price > before) AS n_up, count(*) FILTER (price < before) AS n_down, avg(price / before) AS mean_growth
  FROM growth WHERE before IS NOT NULL GROUP BY ALL
)
SELECT *, 100 * exp(sum(ln(mean_growth)) OVER (PARTITION BY market ORDER BY day)) AS index_level FROM markets
