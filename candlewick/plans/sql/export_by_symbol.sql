-- uses: stored_bars, stored_signal_rows
WITH named AS (
    SELECT
        symbol,
        replace(lower(symbol), '-', '_') AS slug,
        count(*) OVER (PARTITION BY slug) > 1 AS clash
    FROM (SELECT symbol FROM stored_prices UNION SELECT symbol FROM stored_signals)
)
SELECT
    symbol,
    slug,
    'prices_' || slug AS price_set,
    'pred_ma_crossover_' || slug AS signal_set,
    clash,
    if(clash, NULL, (SELECT count(*) FROM stored_bars WHERE symbol = named.symbol)) AS price_rows,
    if(clash, NULL, (SELECT count(*) FROM stored_signal_rows WHERE symbol = named.symbol))
        AS signal_rows
FROM named
