-- uses: feed_records
SELECT payload_id, symbol, date, open, high, low, close, adj_close, volume
FROM feed_records
WHERE feed = 'adjusted_csv' AND reason IS NULL
