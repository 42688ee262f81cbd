-- uses: coerce_volume
SELECT
    batch_id, upper(symbol) AS symbol, date, open, high, low, close, adj_close,
    coerce_volume.volume, load_ts
FROM staged_bars JOIN coerce_volume ON staged_bars.volume IS NOT DISTINCT FROM raw_volume
