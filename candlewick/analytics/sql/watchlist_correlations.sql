-- uses: watchlist_members, signal_history
WITH pairs AS (
    SELECT DISTINCT a.symbol AS symbol_a, b.symbol AS symbol_b
    FROM watchlist_members AS a JOIN watchlist_members AS b USING (watchlist_id)
    WHERE a.symbol < b.symbol
)
SELECT
    symbol_a,
    symbol_b,
    count(*) AS days,
    CASE WHEN min(a.ratio) < max(a.ratio) AND min(b.ratio) < max(b.ratio) THEN
        corr(a.ratio, b.ratio)
    END AS correlation
FROM pairs
JOIN signal_history AS a ON a.symbol = symbol_a AND a.ratio IS NOT NULL
JOIN signal_history AS b ON b.symbol = symbol_b AND b.ratio IS NOT NULL AND a.date = b.date
GROUP BY symbol_a, symbol_b
HAVING days >= 30
