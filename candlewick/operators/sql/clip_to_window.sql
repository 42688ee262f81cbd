-- uses: conform_bars, fetch_windows
SELECT conform_bars.*
FROM conform_bars JOIN fetch_windows USING (symbol)
WHERE date BETWEEN start_date AND end_date
