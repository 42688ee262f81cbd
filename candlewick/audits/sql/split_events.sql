-- uses: good_closes
SELECT
    symbol,
    date,
    lag(date) OVER by_date AS previous_date,
    (adj_close / close) / lag(adj_close / close) OVER by_date AS step
FROM good_closes
WHERE isfinite(adj_close) AND adj_close > 0
WINDOW by_date AS (PARTITION BY symbol ORDER BY date)
QUALIFY step > 1.1 OR step < 0.9
