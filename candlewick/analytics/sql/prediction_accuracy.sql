-- uses: signal_history
SELECT
    symbol,
    year(date)::INTEGER AS year,
    count(*) FILTER (signal = 'BUY' AND up) AS buy_up,
    count(*) FILTER (signal = 'BUY' AND NOT up) AS buy_not_up,
    count(*) FILTER (signal = 'SELL' AND up) AS sell_up,
    count(*) FILTER (signal = 'SELL' AND NOT up) AS sell_not_up,
    (buy_up + sell_not_up) / count(*) AS hit_rate,
    count(*) FILTER (signal = next_day_signal) AS label_kept
FROM (SELECT *, lead(ratio) OVER (PARTITION BY symbol ORDER BY date) > 1 AS up FROM signal_history)
WHERE up IS NOT NULL
GROUP BY symbol, year
