-- uses: fetch_windows
SELECT
    symbol,
    page,
    start_date + 1000 * page AS page_start,
    least(page_start + 999, end_date) AS page_end,
    (page_start - DATE '1970-01-01') * 86400000 AS start_ms,
    (page_end - DATE '1970-01-01') * 86400000 AS end_ms
FROM (
    SELECT *, unnest(range((end_date - start_date) // 1000 + 1))::INTEGER AS page
    FROM fetch_windows
)
