-- uses: stored_bars, stored_crossover
WITH bars AS (
    SELECT symbol, symbol AS series, date, adj_close AS price, 20 AS fast, 50 AS slow
    FROM stored_bars
)
SELECT symbol, date AS as_of, close, adj_close, plain.signal, adjusted.signal AS adjusted_signal
FROM stored_crossover AS plain JOIN {crossover(bars)} AS adjusted USING (symbol, date)
WHERE plain.signal <> adjusted.signal
