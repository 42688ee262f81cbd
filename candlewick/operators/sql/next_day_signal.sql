-- uses: batch_crossover
SELECT batch_id, symbol, as_of, signal, next_day_signal
FROM batch_crossover
