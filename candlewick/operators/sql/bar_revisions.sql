-- uses: bar_loads
WITH winners AS (
    SELECT DISTINCT ON (symbol, date, load_ts) *, [open, high, low, close, adj_close] AS prices
    FROM bar_loads
    ORDER BY open DESC, high DESC, low DESC, close DESC, adj_close DESC
),
starts AS (
    FROM winners
    QUALIFY prices IS DISTINCT FROM lag(prices) OVER (PARTITION BY symbol, date ORDER BY load_ts)
)
SELECT
    symbol, date, row_number() OVER loads AS version, open, high, low, close, adj_close,
    load_ts AS valid_from,
    lead(load_ts) OVER loads AS valid_to
FROM starts
WINDOW loads AS (PARTITION BY symbol, date ORDER BY load_ts)
