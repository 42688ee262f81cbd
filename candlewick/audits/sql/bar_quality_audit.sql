WITH checked AS (
    SELECT
        *,
        [price FOR price IN [open, high, low, close, adj_close] IF isfinite(price)] AS finite,
        [price FOR price IN [open, high, low, close] IF isfinite(price) AND price > 0] AS good
    FROM stored_prices
)
SELECT
    symbol,
    count(*) AS total_rows,
    count(*) - count(date) AS undated,
    count(date) - count(DISTINCT date) AS surplus,
    count(*) FILTER (len(finite) < 5) AS missing_price,
    count(*) FILTER (list_min(finite) <= 0) AS nonpositive_price,
    count(*) FILTER (len(good) = 4 AND (high < list_max(good) OR low > list_min(good)))
        AS bad_range,
    count(*) FILTER (volume IS NULL OR volume < 0) AS bad_volume
FROM checked
GROUP BY symbol
