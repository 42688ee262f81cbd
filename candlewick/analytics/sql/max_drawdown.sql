-- uses: stored_bars
WITH levels AS (
    SELECT symbol, date, adj_close, max(adj_close) OVER (PARTITION BY symbol ORDER BY date) AS peak
    FROM stored_bars
    WHERE isfinite(adj_close) AND adj_close > 0
),
troughs AS (
    SELECT DISTINCT ON (symbol) symbol, date AS trough_date, peak AS top, adj_close / peak AS level
    FROM levels
    ORDER BY level, date
)
SELECT
    symbol,
    1 - level AS drawdown,
    min(date) FILTER (adj_close = top) AS peak_date,
    trough_date,
    min(date) FILTER (date > trough_date AND adj_close >= top AND level < 1) AS recovery_date
FROM troughs JOIN levels USING (symbol)
GROUP BY symbol, level, trough_date
