-- Every landed response once, unchanged.
SELECT DISTINCT seq, fetched_at, status, body, error, request_ids FROM snapshot_responses
