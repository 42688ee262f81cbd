-- uses: symbol_universe, fetch_windows, feed_failover, garbled_responses
WITH counts AS (
    SELECT symbol, count(DISTINCT date) AS dates FROM feed_failover GROUP BY symbol
),
faults AS (
    SELECT symbol, min(error) AS error
    FROM garbled_responses SEMI JOIN fetch_windows USING (symbol) ANTI JOIN counts USING (symbol)
    WHERE request_id IS NULL
    GROUP BY symbol
)
SELECT symbol, CASE WHEN error IS NULL THEN coalesce(dates, 0) END AS prices, error
FROM symbol_universe LEFT JOIN counts USING (symbol) LEFT JOIN faults USING (symbol)
