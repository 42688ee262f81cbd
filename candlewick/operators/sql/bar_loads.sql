-- Every stored or staged version of a bar that has a date and a load time.
-- uses: conform_bars
FROM (FROM stored_prices UNION ALL BY NAME FROM conform_bars)
WHERE date IS NOT NULL AND load_ts IS NOT NULL
