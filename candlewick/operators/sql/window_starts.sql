-- Each watched symbol's first missing date, and where its history starts if none is stored.
-- uses: last_loaded_date
SELECT
    symbol,
    if(symbol = 'BTC-USD', DATE '2017-01-01', DATE '2015-01-01') AS history_start,
    coalesce(last_date + 1, history_start) AS start_date
FROM last_loaded_date
WHERE watched
