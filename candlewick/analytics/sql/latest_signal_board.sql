-- uses: symbol_universe, signal_history, signal_regimes
WITH latest AS (
    FROM signal_history QUALIFY date = max(date) OVER (PARTITION BY symbol)
)
SELECT
    symbol, date AS as_of, close, fast_ma, slow_ma, signal, since,
    (DATE '2024-01-10' - date)::INTEGER AS age_days
FROM symbol_universe
LEFT JOIN latest USING (symbol)
LEFT JOIN (SELECT symbol, max(start_date) AS since FROM signal_regimes GROUP BY ALL) USING (symbol)
