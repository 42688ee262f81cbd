-- A finding belongs to the latest range start that nothing earlier comes within a week of.
-- uses: history_gaps, unfinished_bar_ranges, price_spikes
WITH found AS (
    SELECT symbol, start_date, end_date, 'gap' AS cause FROM history_gaps
    UNION ALL
    SELECT symbol, start_date, end_date, 'unfinished' FROM unfinished_bar_ranges
    UNION ALL
    SELECT symbol, date, date, 'spike' FROM price_spikes
),
starts AS (
    SELECT DISTINCT symbol, start_date
    FROM found AS own
    WHERE NOT EXISTS (
        FROM found
        WHERE symbol = own.symbol AND start_date < own.start_date AND end_date + 7 >= own.start_date
    )
)
SELECT
    starts.symbol,
    starts.start_date,
    max(end_date) AS end_date,
    count(*) AS findings,
    string_agg(DISTINCT cause, ',' ORDER BY cause) AS causes
FROM found
ASOF JOIN starts ON found.symbol = starts.symbol AND found.start_date >= starts.start_date
GROUP BY starts.symbol, starts.start_date
