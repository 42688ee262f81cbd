-- uses: symbol_universe, stage_batch, upsert_prices, stored_signal_rows
WITH named AS (
    SELECT
        symbol,
        replace(lower(symbol), '-', '_') AS slug,
        CASE
            WHEN count(*) OVER (PARTITION BY slug) > 1 THEN 'refused'
            WHEN symbol IN (SELECT symbol FROM stage_batch) THEN 'loaded'
            ELSE 'untouched'
        END AS action
    FROM (
        SELECT symbol FROM symbol_universe UNION SELECT upper(symbol) FROM staged_bars
        UNION SELECT symbol FROM stored_prices UNION SELECT symbol FROM stored_signals
    )
),
loaded AS (FROM upsert_prices SEMI JOIN stage_batch USING (symbol)),
signals AS (
    SELECT symbol, signal FROM {default_crossover(loaded)}
    UNION ALL
    SELECT symbol, signal FROM stored_signal_rows AS kept
    ANTI JOIN loaded ON kept.symbol = loaded.symbol AND kept.as_of = loaded.date
),
figures AS (
    SELECT
        symbol,
        (SELECT count(*) FROM upsert_prices WHERE symbol = named.symbol) AS price_rows,
        (SELECT count(*) FROM signals WHERE symbol = named.symbol) AS signal_rows,
        (SELECT count(*) FROM signals WHERE symbol = named.symbol AND signal = 'BUY') AS buy_rows,
        date AS last_date,
        close AS last_close
    FROM named
    LEFT JOIN (SELECT DISTINCT ON (symbol) * FROM upsert_prices ORDER BY date DESC) USING (symbol)
    WHERE action <> 'refused'
)
FROM named LEFT JOIN figures USING (symbol)
