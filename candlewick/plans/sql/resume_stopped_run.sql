-- uses: ma_crossover, stored_signal_rows
WITH signals AS (
    SELECT *, false AS added FROM stored_signal_rows
    UNION ALL BY NAME
    SELECT *, true AS added FROM ma_crossover ANTI JOIN stored_signal_rows USING (symbol, as_of)
)
SELECT
    symbol, as_of, fast_ma, slow_ma, signal,
    coalesce(lead(signal) OVER (PARTITION BY symbol ORDER BY as_of), signal) AS next_day_signal,
    model_version, added
FROM signals
