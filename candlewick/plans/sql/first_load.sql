-- uses: routed_bars, window_starts
WITH supplied AS (
    FROM routed_bars JOIN window_starts USING (symbol)
    WHERE request_id IS NULL AND date BETWEEN history_start AND DATE '2024-01-10'
    QUALIFY rank() OVER (PARTITION BY symbol, fetched_at ORDER BY priority, feed, attempt) = 1
),
bars AS (FROM {newest_bars(supplied)})
SELECT
    symbol, date, open, high, low, close, adj_close, volume,
    fast_ma, slow_ma, signal, next_day_signal, model_version
FROM {default_crossover(bars)}
