-- uses: conform_bars
SELECT DISTINCT ON (symbol, date) * EXCLUDE (batch_id)
FROM conform_bars
WHERE date IS NOT NULL
ORDER BY load_ts DESC, open DESC, high DESC, low DESC, close DESC, adj_close DESC, volume DESC
