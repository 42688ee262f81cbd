-- uses: responses
WITH failed AS (
    SELECT
        symbol, feed, fetched_at,
        epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER by_time) AS quiet
    FROM responses
    WHERE NOT usable
    WINDOW by_time AS (PARTITION BY symbol, feed ORDER BY fetched_at)
),
numbered AS (
    SELECT
        *,
        count(*) FILTER (quiet > 36 * 3600000000)
            OVER (PARTITION BY symbol, feed ORDER BY fetched_at) AS outage
    FROM failed
)
SELECT
    symbol, feed, min(fetched_at) AS first_failure, max(fetched_at) AS last_failure,
    count(*) AS failures
FROM numbered
GROUP BY symbol, feed, outage
