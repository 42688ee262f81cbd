-- uses: watchlist_members, watchlist_lengths, stored_bars
WITH bars AS (
    SELECT watchlist_id, symbol, (watchlist_id, symbol) AS series, date, close AS price, fast, slow
    FROM watchlist_members
    JOIN watchlist_lengths USING (watchlist_id)
    JOIN stored_bars USING (symbol)
    WHERE fast IS NOT NULL AND slow IS NOT NULL
)
SELECT
    watchlist_id, symbol, date AS as_of, fast_ma, slow_ma, signal,
    count(*) FILTER (signal = 'BUY') OVER (PARTITION BY series) AS buy_bars,
    model_version
FROM {crossover(bars)}
QUALIFY date = max(date) OVER (PARTITION BY series)
