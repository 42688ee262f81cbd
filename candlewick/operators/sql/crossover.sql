-- Adds both averages, the signal and its label to $rows, which has one row per series and date, a
-- price, and the two lengths fast and slow.
WITH exact AS (
    SELECT *, if(abs(price) < 1e12, try_cast(price::VARCHAR AS DECIMAL(20, 8)), NULL) AS exact_price
    FROM $rows
),
frames AS (
    SELECT
        *,
        sum(exact_price) OVER fast_frame AS fast_sum,
        count(exact_price) OVER fast_frame AS fast_count,
        sum(exact_price) OVER slow_frame AS slow_sum,
        count(exact_price) OVER slow_frame AS slow_count
    FROM exact
    WINDOW
        fast_frame AS (PARTITION BY series ORDER BY date ROWS fast - 1 PRECEDING),
        slow_frame AS (PARTITION BY series ORDER BY date ROWS slow - 1 PRECEDING)
)
SELECT
    *,
    fast_sum::DOUBLE / fast_count AS fast_ma,
    slow_sum::DOUBLE / slow_count AS slow_ma,
    if(fast_sum * slow_count > slow_sum * fast_count, 'BUY', 'SELL') AS signal,
    coalesce(lead(signal) OVER (PARTITION BY series ORDER BY date), signal) AS next_day_signal,
    format('ma_{}_{}_v1', fast, slow) AS model_version
FROM frames
