-- uses: fetch_windows, isolate_failures, backfill_replies, responses
WITH tasks AS (
    SELECT 'daily' AS task, symbol, start_date, end_date, prices, error
    FROM fetch_windows JOIN isolate_failures USING (symbol)
    UNION ALL
    SELECT request_id::VARCHAR, symbol, start_date, end_date, prices, message
    FROM backfill_replies WHERE coalesce(start_date <= end_date, true)
),
counts AS (
    SELECT
        coalesce(request_id::VARCHAR, 'daily') AS task, symbol,
        count(*) AS landed, count(*) FILTER (NOT usable OR garbled) AS failed
    FROM responses JOIN feed_routes USING (feed)
    WHERE enabled AND asset_class = if(symbol = 'BTC-USD', 'btc', 'equity')
    GROUP BY ALL
)
SELECT
    task, symbol, start_date, end_date,
    CASE
        WHEN start_date IS NULL THEN 'bad_date'
        WHEN error IS NOT NULL THEN 'undecodable'
        WHEN landed IS NULL THEN 'no_response'
        WHEN failed = landed THEN 'feeds_down'
        ELSE 'no_data'
    END AS cause,
    coalesce(landed, 0) AS responses,
    coalesce(failed, 0) AS failed_responses,
    CASE cause
        WHEN 'no_response' THEN 'No enabled feed has responded'
        WHEN 'feeds_down' THEN 'Every response has failed'
        WHEN 'no_data' THEN 'No feed had a bar in the window'
        ELSE error
    END AS message
FROM tasks LEFT JOIN counts USING (task, symbol)
WHERE coalesce(prices, 0) = 0
