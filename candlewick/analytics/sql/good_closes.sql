-- The stored bars whose close is finite and positive.
-- uses: stored_bars
FROM stored_bars
WHERE isfinite(close) AND close > 0
