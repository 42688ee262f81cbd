-- uses: ma_crossover
SELECT *, TIMESTAMPTZ '2024-01-10 23:45:00+00' AS load_ts
FROM ma_crossover
