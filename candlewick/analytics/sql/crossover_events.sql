-- uses: signal_history
SELECT
    symbol, date AS as_of, signal,
    lead(good_price, 5) OVER by_date / good_price AS growth_5,
    lead(good_price, 20) OVER by_date / good_price AS growth_20
FROM signal_history
WINDOW by_date AS (PARTITION BY symbol ORDER BY date)
QUALIFY signal <> previous_signal
