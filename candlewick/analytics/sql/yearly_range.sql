-- uses: good_closes
SELECT
    symbol,
    date,
    close,
    max(close) OVER frame AS high_52w,
    min(close) OVER frame AS low_52w,
    coalesce(close > max(close) OVER earlier, false) AS new_high,
    coalesce(close < min(close) OVER earlier, false) AS new_low
FROM good_closes
WINDOW
    frame AS (PARTITION BY symbol ORDER BY date RANGE 364 PRECEDING),
    earlier AS (PARTITION BY symbol ORDER BY date RANGE BETWEEN 364 PRECEDING AND 1 PRECEDING)
