-- uses: responses, feed_records
SELECT
    payload_id, symbol, fetched_at, request_id, feed, attempt, page,
    date, open, high, low, close, adj_close, volume
FROM feed_records AS bar
WHERE reason IS NULL AND NOT EXISTS (
    FROM responses AS failed
    WHERE (NOT failed.usable OR failed.garbled)
        AND failed.symbol = bar.symbol
        AND failed.fetched_at = bar.fetched_at
        AND failed.request_id IS NOT DISTINCT FROM bar.request_id
        AND failed.feed = bar.feed
        AND failed.attempt = bar.attempt
        AND failed.page <= bar.page
)
