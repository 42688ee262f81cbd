-- uses: stored_bars
SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date) AS bar_no
FROM stored_bars
