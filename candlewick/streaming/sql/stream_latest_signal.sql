-- uses: stage_batch
SELECT
    symbol, date AS as_of, fast_ma, slow_ma, signal,
    coalesce(signal <> lag(signal) OVER (PARTITION BY symbol ORDER BY date), false) AS crossed
FROM {default_crossover(stage_batch)}
QUALIFY date = max(date) OVER (PARTITION BY symbol)
