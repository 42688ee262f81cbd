-- uses: grid_history
WITH yearly AS (
    SELECT
        symbol, year(date)::INTEGER AS year, fast AS fast_len, slow AS slow_len, count(*) AS moves,
        count(*) FILTER ((previous_signal = 'BUY') = (ratio > 1)) AS hits
    FROM grid_history
    WHERE ratio IS NOT NULL
    GROUP BY ALL
),
judged AS (
    SELECT
        *,
        max(hits) FILTER (fast_len = 20 AND slow_len = 50) OVER (PARTITION BY symbol, year)
            AS default_hits,
        sum(hits) OVER (
            PARTITION BY symbol, fast_len, slow_len
            ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS earlier_hits
    FROM yearly
)
SELECT DISTINCT ON (symbol, year) * EXCLUDE (earlier_hits)
FROM judged
WHERE earlier_hits IS NOT NULL
ORDER BY earlier_hits DESC, slow_len, fast_len
