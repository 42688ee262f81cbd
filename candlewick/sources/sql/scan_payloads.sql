-- uses: responses
SELECT payload_id, symbol, fetched_at, request_id, feed, attempt, page, strlen(body) AS body_bytes
FROM responses
WHERE usable
