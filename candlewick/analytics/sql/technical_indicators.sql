-- uses: stored_bars
WITH RECURSIVE moves AS MATERIALIZED (
    SELECT
        symbol, date,
        row_number() OVER history AS n,
        lag(close) OVER history AS previous,
        greatest(close - previous, 0) AS gain,
        greatest(previous - close, 0) AS loss,
        greatest(high, low, previous) - least(high, low, previous) AS span,
        if(n >= 20, avg(close) OVER band, NULL) AS middle,
        2 * stddev_pop(close) OVER band AS margin
    FROM stored_bars
    WHERE high > 0 AND low > 0 AND close > 0 AND high < 1e12 AND low < 1e12 AND close < 1e12
    WINDOW
        history AS (PARTITION BY symbol ORDER BY date),
        band AS (PARTITION BY symbol ORDER BY date ROWS 19 PRECEDING)
),
smoothed(symbol, n, up, down, atr) AS (
    SELECT symbol, 15::BIGINT, avg(gain), avg(loss), avg(span)
    FROM moves WHERE n BETWEEN 2 AND 15 GROUP BY symbol
    UNION ALL
    SELECT
        moves.symbol, moves.n,
        up + (gain - up) / 14, down + (loss - down) / 14, atr + (span - atr) / 14
    FROM smoothed JOIN moves ON moves.symbol = smoothed.symbol AND moves.n = smoothed.n + 1
)
SELECT
    symbol, date, 100 * up / nullif(up + down, 0) AS rsi, atr,
    middle - margin AS band_low, middle + margin AS band_high
FROM moves LEFT JOIN smoothed USING (symbol, n)
