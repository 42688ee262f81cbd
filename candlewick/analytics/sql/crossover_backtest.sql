-- uses: signal_history
SELECT
    symbol,
    count(*) AS bars,
    count(*) FILTER (previous_signal = 'BUY') AS held_bars,
    count(*) FILTER (previous_signal = 'SELL' AND signal = 'BUY') AS entries,
    coalesce(product(ratio ORDER BY date) FILTER (previous_signal = 'BUY'), 1) AS strategy_growth,
    coalesce(product(ratio ORDER BY date), 1) AS hold_growth
FROM signal_history
GROUP BY symbol
