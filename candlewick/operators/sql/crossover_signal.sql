-- uses: stored_crossover
SELECT symbol, date, signal
FROM stored_crossover
