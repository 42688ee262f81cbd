-- uses: loaded_bars, stored_signal_rows
WITH fresh AS (
    SELECT
        symbol, date AS as_of, fast_ma, slow_ma, signal,
        if(count(*) OVER (PARTITION BY symbol) > 1, next_day_signal, NULL) AS next_day_signal,
        model_version
    FROM {default_crossover(loaded_bars)}
)
SELECT *, true AS loaded FROM fresh
UNION ALL
SELECT * EXCLUDE (load_ts), false FROM stored_signal_rows ANTI JOIN fresh USING (symbol, as_of)
