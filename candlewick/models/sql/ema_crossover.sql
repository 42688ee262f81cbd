-- Folds each bar's whole history anew.
-- uses: stored_bars
WITH histories AS (
    SELECT
        symbol,
        date,
        list(close) FILTER (abs(close) < 1e12) OVER (PARTITION BY symbol ORDER BY date) AS closes
    FROM stored_bars
)
SELECT
    symbol,
    date AS as_of,
    list_reduce(closes, lambda ema, price: ema + (price - ema) * 2 / 21) AS fast_ema,
    list_reduce(closes, lambda ema, price: ema + (price - ema) * 2 / 51) AS slow_ema,
    if(fast_ema - slow_ema > 1e-9 * abs(slow_ema), 'BUY', 'SELL') AS signal
FROM histories
