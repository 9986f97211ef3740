-- The stored row and every accepted landing of a bar in order; equal neighbours are one version.
WITH landed AS (
  SELECT DISTINCT ON (seq) seq, fetched_at, ticker, CASE WHEN regexp_full_match(bar_start, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}') THEN try_strptime(bar_start, '%Y-%m-%d %H:%M:%S%z') END AS datetime,
         [open, high, low, close, dividends, stock_splits, capital_gains] AS m, volume
  FROM bar_landings WHERE ticker IN (SELECT asset_id FROM asset_universe WHERE feed = 'bars')
), states AS (
  SELECT ticker, datetime, seq, fetched_at, list_transform(m, lambda x: CASE WHEN NOT isnan(x) THEN x END) AS m, volume FROM landed WHERE datetime IS NOT NULL
  UNION ALL
  SELECT ticker, datetime, -1, NULL, [open, high, low, close, dividends, stock_splits, capital_gains], volume FROM stored_bars
), marked AS (
  SELECT *, row_number() OVER w = 1 OR (m, volume) IS DISTINCT FROM (lag(m) OVER w, lag(volume) OVER w) AS starts
  FROM states WINDOW w AS (PARTITION BY ticker, datetime ORDER BY seq)
)
SELECT ticker, datetime, (row_number() OVER w)::INT AS version, fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to,
       m[1] AS open, m[2] AS high, m[3] AS low, m[4] AS close, volume, m[5] AS dividends, m[6] AS stock_splits, m[7] AS capital_gains
FROM marked WHERE starts WINDOW w AS (PARTITION BY ticker, datetime ORDER BY seq)
