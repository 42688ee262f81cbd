-- uses: stored_bars
WITH spans AS (
    SELECT symbol, min(date) + unnest(range(max(date) - min(date) + 1))::INTEGER AS day
    FROM stored_bars
    GROUP BY symbol
),
days AS (
    SELECT spans.symbol, day, date AS last_stored, ends_with(spans.symbol, '-USD') AS coin
    FROM spans ASOF JOIN stored_bars AS bar ON spans.symbol = bar.symbol AND day >= date
),
market_days AS (
    SELECT day
    FROM days
    WHERE NOT coin
    GROUP BY day
    HAVING 2 * count(*) FILTER (day = last_stored) > count(*)
)
SELECT symbol, min(day) AS start_date, max(day) AS end_date, count(*) AS missing_days
FROM days
WHERE day > last_stored AND (coin OR day IN (FROM market_days))
GROUP BY symbol, last_stored
