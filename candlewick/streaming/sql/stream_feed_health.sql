-- uses: responses
SELECT
    feed,
    to_timestamp((floor(epoch_us(fetched_at) / 3600000000) - hours_back) * 3600) AS window_start,
    count(*) AS responses,
    count(*) FILTER (windowed.usable) AS usable,
    count(*) FILTER (status = 429) AS throttled,
    count(*) FILTER (status IS NULL) AS timed_out
FROM (SELECT *, unnest(range(6)) AS hours_back FROM responses) AS windowed
GROUP BY feed, window_start
