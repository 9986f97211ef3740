-- Stored bars whose close is zero or negative.
SELECT ticker, datetime, close FROM stored_bars WHERE close <= 0 AND NOT isnan(close)
