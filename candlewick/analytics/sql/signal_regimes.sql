-- uses: signal_history
WITH numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY symbol ORDER BY date)
            - row_number() OVER (PARTITION BY symbol, signal ORDER BY date) AS run
    FROM signal_history
),
runs AS (
    SELECT
        symbol, min(date) AS start_date, max(date) AS end_date, signal, count(*) AS bars,
        first(good_price ORDER BY date) AS entry_price
    FROM numbered
    GROUP BY symbol, signal, run
)
SELECT
    *,
    lead(entry_price) OVER (PARTITION BY symbol ORDER BY start_date) AS exit_price,
    exit_price / entry_price AS growth
FROM runs
