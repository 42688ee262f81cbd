-- uses: stored_bars, alias_groups
WITH members AS (
    SELECT
        symbol,
        first(symbol) OVER ranking AS instrument,
        row_number() OVER ranking AS place
    FROM (SELECT symbol, max(date) AS last_date FROM stored_bars GROUP BY symbol)
    LEFT JOIN alias_groups USING (symbol)
    WINDOW ranking AS (PARTITION BY coalesce(group_symbol, symbol) ORDER BY last_date DESC, symbol)
),
joined AS (
    SELECT
        instrument AS symbol, members.symbol AS source_symbol,
        date, open, high, low, close, adj_close, volume
    FROM stored_bars JOIN members ON stored_bars.symbol = members.symbol
    QUALIFY row_number() OVER (PARTITION BY instrument, date ORDER BY place) = 1
)
SELECT
    symbol AS instrument, date, source_symbol, open, high, low, close, adj_close, volume,
    fast_ma, slow_ma, signal
FROM {default_crossover(joined)}
