-- uses: routed_bars, fetch_windows
SELECT symbol, fetched_at, feed, attempt, date, open, high, low, close, adj_close, volume
FROM routed_bars JOIN fetch_windows USING (symbol)
WHERE request_id IS NULL AND date BETWEEN start_date AND end_date
QUALIFY rank() OVER (PARTITION BY symbol, fetched_at ORDER BY priority, feed, attempt) = 1
