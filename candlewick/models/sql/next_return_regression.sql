-- uses: signal_history
WITH examples AS (
    SELECT
        symbol,
        fast_ma / slow_ma - 1 AS x,
        ln(lead(ratio) OVER (PARTITION BY symbol ORDER BY date)) AS y
    FROM signal_history
    QUALIFY fast_ma > 0 AND slow_ma > 0 AND y IS NOT NULL
)
SELECT
    symbol,
    count(*) AS examples,
    if(stddev_pop(x) >= 1e-9, regr_slope(y, x), NULL) AS slope,
    if(stddev_pop(x) >= 1e-9, regr_intercept(y, x), NULL) AS intercept
FROM examples
GROUP BY symbol
HAVING count(*) >= 30
