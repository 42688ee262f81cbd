-- uses: requested_bars, stored_bars
WITH bars AS (
    SELECT *, true AS reloaded FROM {newest_bars(requested_bars)}
    UNION ALL BY NAME
    SELECT *, false AS reloaded
    FROM stored_bars
    SEMI JOIN requested_bars AS same_symbol USING (symbol)
    ANTI JOIN requested_bars AS same_bar USING (symbol, date)
)
SELECT
    symbol, date, open, high, low, close, adj_close, volume, reloaded,
    fast_ma, slow_ma, signal, next_day_signal, model_version
FROM {default_crossover(bars)}
