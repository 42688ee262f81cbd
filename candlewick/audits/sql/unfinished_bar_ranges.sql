-- uses: stored_bars
WITH numbered AS (
    SELECT
        symbol,
        date,
        coalesce((load_ts AT TIME ZONE 'UTC')::DATE <= date, false) AS unfinished,
        row_number() OVER (PARTITION BY symbol ORDER BY date)
            - row_number() OVER (PARTITION BY symbol, unfinished ORDER BY date) AS run
    FROM stored_bars
)
SELECT symbol, min(date) AS start_date, max(date) AS end_date, count(*) AS bars
FROM numbered
WHERE unfinished
GROUP BY symbol, run
