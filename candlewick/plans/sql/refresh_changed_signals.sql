-- uses: stored_crossover, upsert_prices
SELECT
    symbol, date AS as_of, new.fast_ma, new.slow_ma, new.signal, new.next_day_signal,
    new.model_version,
    if(old.symbol IS NULL, 'insert', 'update') AS change
FROM {default_crossover(upsert_prices)} AS new
LEFT JOIN stored_crossover AS old USING (symbol, date)
WHERE old.symbol IS NULL
    OR new.fast_sum * old.fast_count <> old.fast_sum * new.fast_count
    OR new.slow_sum * old.slow_count <> old.slow_sum * new.slow_count
    OR (new.fast_ma IS NULL) <> (old.fast_ma IS NULL)
    OR (new.slow_ma IS NULL) <> (old.slow_ma IS NULL)
    OR new.signal <> old.signal
    OR new.next_day_signal <> old.next_day_signal
