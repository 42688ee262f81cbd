-- The winning version of every dated stored bar.
SELECT DISTINCT ON (symbol, date) *
FROM stored_prices
WHERE date IS NOT NULL
ORDER BY load_ts DESC, open DESC, high DESC, low DESC, close DESC, adj_close DESC, volume DESC
