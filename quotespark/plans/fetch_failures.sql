-- Requests of every recorded run that brought no bars: never answered, failed or empty.
WITH asked AS (
  SELECT DISTINCT r.run_at, u.asset_id AS ticker
  FROM (SELECT DISTINCT run_at FROM recorded_fetches) r, asset_universe u
  WHERE u.feed = 'bars'
), answers AS (
  SELECT DISTINCT ON (ticker, run_at) ticker, run_at, error, bars, TRUE AS answered FROM recorded_fetches
), judged AS (
  SELECT run_at, ticker, error,
         CASE WHEN answered IS NULL THEN 'no_answer' WHEN error IS NOT NULL THEN 'error' WHEN bars IS NULL OR len(bars) = 0 THEN 'empty' END AS reason
  FROM asked LEFT JOIN answers USING (run_at, ticker)
)
SELECT run_at, ticker, reason, CASE WHEN reason = 'error' THEN error END AS error FROM judged WHERE reason IS NOT NULL
