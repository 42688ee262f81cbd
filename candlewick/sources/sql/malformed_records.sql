-- uses: feed_records
SELECT payload_id, record_key, symbol, feed, reason, coalesce(record::VARCHAR, 'null') AS record
FROM feed_records
WHERE record_key IS NOT NULL AND reason IS NOT NULL
