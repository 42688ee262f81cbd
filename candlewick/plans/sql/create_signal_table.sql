-- uses: stored_signal_rows
SELECT
    year(as_of)::INTEGER AS year,
    count(*) AS stored_rows,
    count(DISTINCT symbol) AS symbols,
    min(as_of) AS first_date,
    max(as_of) AS last_date
FROM stored_signal_rows
GROUP BY year
