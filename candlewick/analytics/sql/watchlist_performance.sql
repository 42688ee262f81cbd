-- uses: watchlist_members, signal_history
WITH daily AS (
    SELECT
        watchlist_id,
        date,
        avg(ratio) AS held,
        avg(if(previous_signal = 'BUY', ratio, 1)) AS followed
    FROM watchlist_members JOIN signal_history USING (symbol)
    WHERE ratio IS NOT NULL
    GROUP BY ALL
)
SELECT
    watchlist_id,
    date_trunc('month', date)::DATE AS month,
    count(*) AS days,
    product(held) AS hold_growth,
    product(followed) AS strategy_growth
FROM daily
GROUP BY ALL
