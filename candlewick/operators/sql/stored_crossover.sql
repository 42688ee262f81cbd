-- uses: stored_bars
FROM {default_crossover(stored_bars)}
