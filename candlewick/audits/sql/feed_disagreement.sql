-- uses: concat_pages
WITH quotes AS (
    SELECT DISTINCT ON (symbol, feed, date) symbol, feed, date, close
    FROM concat_pages
    WHERE isfinite(close) AND close > 0
    ORDER BY fetched_at DESC, payload_id DESC, close DESC
)
SELECT
    symbol,
    a.feed AS feed_a,
    b.feed AS feed_b,
    count(*) AS days,
    count(*) FILTER (a.close <> b.close) AS differing_days,
    avg(greatest(a.close, b.close) / least(a.close, b.close)) AS mean_spread,
    max(greatest(a.close, b.close) / least(a.close, b.close)) AS max_spread
FROM quotes AS a JOIN quotes AS b USING (symbol, date)
WHERE a.feed < b.feed
GROUP BY ALL
