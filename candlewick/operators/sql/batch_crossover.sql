-- uses: conform_bars
WITH bars AS (
    SELECT DISTINCT ON (batch_id, symbol, date)
        *, (batch_id, symbol) AS series, close AS price, 20 AS fast, 50 AS slow
    FROM conform_bars
    WHERE date IS NOT NULL
    ORDER BY load_ts DESC, open DESC, high DESC, low DESC, close DESC
)
SELECT
    batch_id, symbol, date AS as_of, fast_ma, slow_ma, signal,
    if(count(*) OVER (PARTITION BY series) > 1, next_day_signal, NULL) AS next_day_signal,
    model_version,
    load_ts AS bar_load_ts
FROM {crossover(bars)}
