-- uses: stored_bars
SELECT
    year(date)::INTEGER AS year,
    count(*) AS stored_rows,
    count(DISTINCT symbol) AS symbols,
    min(date) AS first_date,
    max(date) AS last_date
FROM stored_bars
GROUP BY year
