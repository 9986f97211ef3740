-- Snapshot-feed ids in batches of floor(position / 30), joined in position order.
SELECT (position // 30)::BIGINT AS batch_no,
       string_agg(asset_id, ',' ORDER BY position) AS ids,
       count(*)::INTEGER AS n_ids,
       min(position) AS first_position,
       max(position) AS last_position
FROM asset_universe
WHERE feed = 'snapshots'
GROUP BY 1
