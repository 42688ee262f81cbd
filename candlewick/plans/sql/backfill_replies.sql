-- uses: request_windows, requested_bars, garbled_responses
WITH outcomes AS (
    SELECT
        *,
        CASE
            WHEN start_date IS NULL THEN 'Invalid date format. Use YYYY-MM-DD.'
            WHEN start_date <= end_date AND dates IS NULL THEN error
        END AS message
    FROM request_windows
    LEFT JOIN (
        SELECT request_id, count(DISTINCT date) AS dates FROM requested_bars GROUP BY ALL
    ) USING (request_id)
    LEFT JOIN (
        SELECT request_id, symbol, min(error) AS error FROM garbled_responses GROUP BY ALL
    ) USING (request_id, symbol)
)
SELECT
    request_id, symbol, start_date, end_date,
    if(message IS NULL, 'completed', 'error') AS status,
    if(message IS NULL, coalesce(dates, 0), NULL) AS prices,
    prices AS predictions,
    message
FROM outcomes
