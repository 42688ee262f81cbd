-- uses: loaded_crossover
SELECT
    symbol, date, open, high, low, close, adj_close, volume,
    fast_ma, slow_ma, signal, next_day_signal, model_version
FROM loaded_crossover
WHERE loaded
