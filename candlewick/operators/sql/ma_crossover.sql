-- uses: stored_crossover
SELECT symbol, date AS as_of, fast_ma, slow_ma, signal, next_day_signal, model_version
FROM stored_crossover
