-- uses: good_closes
WITH days AS (
    SELECT symbol, min(date) + unnest(range(max(date) - min(date) + 1))::INTEGER AS day
    FROM good_closes
    GROUP BY symbol
)
SELECT days.symbol, day AS date, close, bar.date AS source_date, bar.date < day AS filled
FROM days ASOF JOIN good_closes AS bar ON days.symbol = bar.symbol AND day >= bar.date
