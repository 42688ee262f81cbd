-- uses: watchlist_lengths
SELECT
    watchlist_id,
    fast_len,
    slow_len,
    concat_ws(' and ', if(fast IS NULL, 'fast_len', NULL), if(slow IS NULL, 'slow_len', NULL))
        || ' must be a whole number from 1 to 999999' AS error
FROM watchlist_lengths
WHERE fast IS NULL OR slow IS NULL
