-- uses: stored_crossover
SELECT symbol, date, close, fast_ma AS moving_average
FROM stored_crossover
