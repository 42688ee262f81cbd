-- Every stored bar with its signal, the signal before it and its price ratio.
-- uses: stored_crossover
SELECT
    *,
    if(isfinite(adj_close) AND adj_close > 0, adj_close, NULL) AS good_price,
    good_price / lag(good_price) OVER by_date AS ratio,
    lag(signal) OVER by_date AS previous_signal
FROM stored_crossover
WINDOW by_date AS (PARTITION BY symbol ORDER BY date)
