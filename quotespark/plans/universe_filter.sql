-- Distinct landings whose ticker is exactly an asset id of the universe's bar feed.
SELECT DISTINCT seq, ticker, fetched_at
FROM bar_landings
WHERE ticker IN (SELECT asset_id FROM asset_universe WHERE feed = 'bars')
