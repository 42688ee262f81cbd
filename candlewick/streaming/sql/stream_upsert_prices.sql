-- uses: stage_batch, stored_bars
SELECT DISTINCT ON (symbol, date) *
FROM (FROM stage_batch UNION ALL FROM stored_bars)
ORDER BY load_ts DESC, open DESC, high DESC, low DESC, close DESC, adj_close DESC, volume DESC
