-- The bars that the fetches of backfill requests supply.
-- uses: routed_bars, request_windows
FROM routed_bars JOIN request_windows USING (request_id, symbol)
WHERE date BETWEEN start_date AND end_date
QUALIFY rank() OVER (PARTITION BY request_id, fetched_at ORDER BY priority, feed, attempt) = 1
