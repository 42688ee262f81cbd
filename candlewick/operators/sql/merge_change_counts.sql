-- uses: conform_bars, stage_batch, stored_bars
WITH compared AS (
    SELECT
        symbol,
        CASE
            WHEN old.symbol IS NULL THEN 'inserted'
            WHEN (new.open, new.high, new.low, new.close, new.adj_close, new.volume)
                IS DISTINCT FROM (old.open, old.high, old.low, old.close, old.adj_close, old.volume)
                THEN 'changed'
            ELSE 'unchanged'
        END AS effect,
        new.load_ts < old.load_ts AS older
    FROM stage_batch AS new LEFT JOIN stored_bars AS old USING (symbol, date)
)
SELECT
    symbol,
    submitted,
    count(*) FILTER (effect = 'inserted') AS inserted,
    count(*) FILTER (effect = 'changed') AS changed,
    count(*) FILTER (effect = 'unchanged') AS unchanged,
    count(*) FILTER (effect = 'changed' AND older) AS stale
FROM (SELECT symbol, count(*) AS submitted FROM conform_bars GROUP BY symbol)
LEFT JOIN compared USING (symbol)
GROUP BY symbol, submitted
