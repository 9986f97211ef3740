-- Each response with the UTC hour of its own fetch time.
SELECT DISTINCT seq, fetched_at, date_trunc('hour', fetched_at) AS datetime FROM snapshot_responses
