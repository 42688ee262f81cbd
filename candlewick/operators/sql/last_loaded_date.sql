-- uses: symbol_universe
SELECT
    symbol,
    lists IS NOT NULL AS watched,
    last_date,
    (DATE '2024-01-10' - last_date)::INTEGER AS days_behind
FROM symbol_universe
FULL JOIN (SELECT symbol, max(date) AS last_date FROM stored_prices GROUP BY symbol) USING (symbol)
