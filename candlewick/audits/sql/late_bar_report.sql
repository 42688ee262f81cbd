-- uses: concat_pages, stored_bars
WITH offers AS (
    SELECT DISTINCT ON (symbol, date) symbol, date, feed, close AS offered_close
    FROM concat_pages
    WHERE request_id IS NULL AND isfinite(close) AND close > 0
    ORDER BY fetched_at DESC, payload_id DESC, close DESC
),
spans AS (
    SELECT symbol, min(date) AS first_date, max(date) AS last_date FROM stored_bars GROUP BY symbol
)
SELECT
    symbol, date, if(bar.symbol IS NULL, 'missing', 'corrected') AS kind, feed, offered_close,
    close AS stored_close
FROM offers JOIN spans USING (symbol) LEFT JOIN stored_bars AS bar USING (symbol, date)
WHERE date BETWEEN first_date AND last_date AND offered_close IS DISTINCT FROM close
