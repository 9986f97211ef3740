-- over: refreshed_asset_prices
-- Each asset's latest price at four times and the changes between them.
WITH prices AS (
  SELECT asset_id, CASE asset_type WHEN 'Stock' THEN 'bars' ELSE 'snapshots' END AS feed, datetime, price_usd AS price FROM refreshed_asset_prices WHERE price_usd > 0
), latest AS (
  SELECT asset_id, feed, arg_max(price, datetime) FILTER (datetime <= TIMESTAMPTZ '2024-04-01 00:00:00+00') AS price,
         max(datetime) FILTER (datetime <= TIMESTAMPTZ '2024-04-01 00:00:00+00') AS priced_at,
         [arg_max(price, datetime) FILTER (datetime <= TIMESTAMPTZ '2024-03-31 00:00:00+00'), arg_max(price, datetime) FILTER (datetime <= TIMESTAMPTZ '2024-03-25 00:00:00+00'),
          arg_max(price, datetime) FILTER (datetime <= TIMESTAMPTZ '2024-03-02 00:00:00+00')] AS earlier
  FROM prices GROUP BY ALL
), changes AS (
  SELECT *, list_transform(earlier, lambda e: (sign(price - e) * ((20000 * replace(abs(price - e)::DECIMAL(38,18)::VARCHAR, '.', '')::HUGEINT + replace(e::DECIMAL(38,18)::VARCHAR, '.', '')::HUGEINT)
         // (2 * replace(e::DECIMAL(38,18)::VARCHAR, '.', '')::HUGEINT))::DECIMAL(38,0) * 0.01)::DECIMAL(20,2)) AS c
  FROM latest
)
SELECT asset_id, market, currency, price, priced_at, c[1] AS change_1d, c[2] AS change_7d, c[3] AS change_30d
FROM asset_universe LEFT JOIN changes USING (asset_id, feed)
