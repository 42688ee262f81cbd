-- uses: batch_crossover, stored_signal_rows
SELECT DISTINCT ON (symbol, as_of)
    symbol, as_of, fast_ma, slow_ma, signal, next_day_signal, model_version
FROM (FROM batch_crossover UNION ALL BY NAME FROM stored_signal_rows)
ORDER BY bar_load_ts DESC, batch_id DESC
