-- Every stored bar once per pair of lengths, with that pair's signal and the one before.
-- uses: signal_history
WITH bars AS (
    SELECT symbol, (symbol, fast, slow) AS series, date, price, ratio, fast, slow
    FROM (
        SELECT *, unnest([20, 50, 100, 200]) AS slow
        FROM (
            SELECT symbol, date, price, ratio, unnest([5, 10, 20, 50]) AS fast FROM signal_history
        )
    )
    WHERE fast < slow
)
SELECT *, lag(signal) OVER (PARTITION BY series ORDER BY date) AS previous_signal
FROM {crossover(bars)}
