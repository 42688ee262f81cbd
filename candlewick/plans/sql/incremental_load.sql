-- uses: loaded_crossover, stored_signal_rows
WITH signals AS (
    SELECT DISTINCT ON (symbol, date) symbol, date, fast_ma, slow_ma, signal, model_version
    FROM (
        SELECT *, if(loaded, 1, 3) AS choice FROM loaded_crossover
        UNION ALL BY NAME
        SELECT *, as_of AS date, 2 AS choice FROM stored_signal_rows
    )
    ORDER BY choice
),
labelled AS (
    SELECT *, coalesce(lead(signal) OVER (PARTITION BY symbol ORDER BY date), signal) AS label
    FROM signals
)
SELECT
    symbol, date, open, high, low, close, adj_close, volume, loaded,
    labelled.fast_ma, labelled.slow_ma, labelled.signal, label AS next_day_signal,
    labelled.model_version
FROM loaded_crossover JOIN labelled USING (symbol, date)
