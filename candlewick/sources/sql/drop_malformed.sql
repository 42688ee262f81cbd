-- uses: feed_records
SELECT payload_id, symbol, date, open, high, low, close, adj_close, volume
FROM feed_records
WHERE record_key IS NOT NULL AND reason IS NULL
