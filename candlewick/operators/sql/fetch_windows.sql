-- uses: window_starts
SELECT symbol, start_date, DATE '2024-01-10' AS end_date
FROM window_starts
WHERE start_date <= end_date
