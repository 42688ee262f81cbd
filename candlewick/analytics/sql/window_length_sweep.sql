-- uses: grid_history
SELECT
    symbol,
    fast AS fast_len,
    slow AS slow_len,
    count(*) FILTER (signal = 'BUY') AS buy_bars,
    count(*) FILTER (signal <> previous_signal) AS switches,
    coalesce(product(ratio ORDER BY date) FILTER (previous_signal = 'BUY'), 1) AS strategy_growth
FROM grid_history
GROUP BY symbol, fast, slow
