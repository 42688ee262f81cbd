-- uses: good_closes
WITH RECURSIVE good AS (
    FROM good_closes
    WHERE isfinite(open) AND isfinite(high) AND isfinite(low)
        AND open > 0 AND high > 0 AND low > 0 AND volume > 0
),
links AS (
    SELECT a.symbol, b.symbol AS other
    FROM good AS a JOIN good AS b USING (date, open, high, low, close, volume)
    WHERE a.symbol <> b.symbol
    GROUP BY ALL
    HAVING count(*) >= 20
),
reach(symbol, other) AS (
    FROM links
    UNION
    SELECT reach.symbol, links.other FROM reach JOIN links ON reach.other = links.symbol
)
SELECT symbol, min(other) AS group_symbol, count(*) AS group_size
FROM reach
GROUP BY symbol
