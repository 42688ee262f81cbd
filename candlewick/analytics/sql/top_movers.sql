-- uses: signal_history
SELECT
    date,
    if(ratio > 1, 'gain', 'loss') AS side,
    row_number() OVER (
        PARTITION BY date, side ORDER BY if(ratio > 1, -ratio, ratio), symbol
    )::INTEGER AS place,
    symbol,
    ratio - 1 AS daily_return
FROM signal_history
WHERE ratio <> 1
QUALIFY place <= 10
