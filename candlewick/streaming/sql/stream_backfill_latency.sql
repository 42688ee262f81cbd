-- uses: responses
SELECT
    request.request_id,
    upper(request.symbol) AS symbol,
    count(payload_id) AS answers,
    min(fetched_at) AS first_answer_at,
    (epoch_us(first_answer_at) - epoch_us(requested_at)) // 1000000 AS wait_seconds
FROM backfill_requests AS request
LEFT JOIN responses
    ON usable
    AND responses.request_id = request.request_id
    AND epoch_us(fetched_at) - epoch_us(requested_at) BETWEEN 0 AND 3600000000
GROUP BY request.request_id, request.symbol, requested_at
