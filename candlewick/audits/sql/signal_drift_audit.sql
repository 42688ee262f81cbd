-- uses: stored_signal_rows, stored_bars
WITH stored AS (
    SELECT
        symbol,
        as_of AS date,
        signal AS stored_signal,
        regexp_extract(model_version, '^ma_0*([1-9]\d{0,5})_0*([1-9]\d{0,5})_v1$', ['f', 's'])
            AS named,
        try_cast(named['f'] AS INTEGER) AS fast,
        try_cast(named['s'] AS INTEGER) AS slow
    FROM stored_signal_rows
),
bars AS (
    SELECT symbol, (symbol, fast, slow) AS series, date, close AS price, fast, slow
    FROM (SELECT DISTINCT symbol, fast, slow FROM stored WHERE fast IS NOT NULL)
    JOIN stored_bars USING (symbol)
)
SELECT
    symbol,
    count(*) AS signal_rows,
    count(*) - count(fast) AS unknown_model,
    count(fast) - count(signal) AS without_bar,
    count(signal) FILTER (signal IS DISTINCT FROM stored_signal) AS drifted,
    count(*) FILTER (signal = stored_signal) AS agreed
FROM stored LEFT JOIN {crossover(bars)} USING (symbol, fast, slow, date)
GROUP BY symbol
