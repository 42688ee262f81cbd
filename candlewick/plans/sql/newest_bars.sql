-- One bar per symbol and date of $rows, from the latest fetch.
SELECT DISTINCT ON (symbol, date) symbol, date, open, high, low, close, adj_close, volume
FROM $rows
ORDER BY fetched_at DESC, open DESC, high DESC, low DESC, close DESC, adj_close DESC, volume DESC
