-- Walks through each symbol's runs one at a time, carrying the first date that is still missing.
-- uses: routed_bars, window_starts
WITH RECURSIVE offers AS (
    SELECT *, dense_rank() OVER (PARTITION BY symbol ORDER BY fetched_at) AS run
    FROM routed_bars JOIN window_starts USING (symbol)
    WHERE request_id IS NULL AND date BETWEEN start_date AND (fetched_at AT TIME ZONE 'UTC')::DATE
),
progress(symbol, run, missing_from) AS (
    SELECT symbol, 1::BIGINT, start_date FROM window_starts
    UNION ALL
    SELECT symbol, run + 1, coalesce(
        first(date + 1 ORDER BY priority, feed, attempt, date DESC) FILTER (date >= missing_from),
        missing_from
    )
    FROM progress JOIN offers USING (symbol, run)
    GROUP BY symbol, run, missing_from
),
supplied AS (
    FROM offers JOIN progress USING (symbol, run)
    WHERE date >= missing_from
    QUALIFY rank() OVER (PARTITION BY symbol, run ORDER BY priority, feed, attempt) = 1
)
SELECT DISTINCT ON (symbol, date)
    symbol, date, open, high, low, close, adj_close, volume, fetched_at, feed
FROM supplied
ORDER BY open DESC, high DESC, low DESC, close DESC, adj_close DESC, volume DESC
