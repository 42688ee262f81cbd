-- One row per list and symbol on it.
SELECT DISTINCT
    watchlist_id,
    upper(regexp_replace(entry, '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$', '', 'g')) AS symbol
FROM (SELECT watchlist_id, unnest(string_split(symbols, ',')) AS entry FROM watchlists)
WHERE symbol <> ''
