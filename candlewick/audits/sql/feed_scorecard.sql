-- uses: responses, concat_pages, feed_failover
WITH asked AS (
    SELECT symbol, fetched_at, feed, count(*) AS sent, count(*) FILTER (status = 200) AS ok
    FROM responses
    WHERE request_id IS NULL
    GROUP BY ALL
),
offered AS (
    SELECT symbol, fetched_at, feed, count(*) AS decoded
    FROM concat_pages
    WHERE request_id IS NULL
    GROUP BY ALL
),
winners AS (
    SELECT DISTINCT symbol, fetched_at, feed, true AS won FROM feed_failover
)
SELECT
    feed,
    (fetched_at AT TIME ZONE 'UTC')::DATE AS day,
    sum(sent)::BIGINT AS responses,
    sum(ok)::BIGINT AS answered,
    count(*) AS fetches,
    count(decoded) AS with_bars,
    coalesce(sum(decoded), 0)::BIGINT AS bars,
    count(won) AS supplied
FROM asked
LEFT JOIN offered USING (symbol, fetched_at, feed)
LEFT JOIN winners USING (symbol, fetched_at, feed)
GROUP BY feed, day
