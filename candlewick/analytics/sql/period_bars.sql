-- uses: stored_bars
SELECT
    symbol,
    period,
    date_trunc(period, date)::DATE AS period_start,
    arg_min(open, date) FILTER (isfinite(open) AND open > 0) AS open,
    max(high) FILTER (isfinite(high) AND high > 0) AS high,
    min(low) FILTER (isfinite(low) AND low > 0) AS low,
    arg_max(close, date) FILTER (isfinite(close) AND close > 0) AS close,
    try_cast(sum(volume) FILTER (volume >= 0) AS BIGINT) AS volume,
    count(*) AS bars
FROM (SELECT *, unnest(['week', 'month', 'year']) AS period FROM stored_bars)
GROUP BY symbol, period, period_start
