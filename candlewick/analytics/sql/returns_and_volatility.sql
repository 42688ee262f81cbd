-- uses: signal_history
SELECT
    symbol,
    date,
    ratio - 1 AS daily_return,
    stddev_samp(daily_return) OVER (PARTITION BY symbol ORDER BY date ROWS 19 PRECEDING)
        AS volatility
FROM signal_history
