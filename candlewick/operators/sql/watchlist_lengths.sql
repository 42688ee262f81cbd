-- Each list's lengths as numbers; null where one is not valid.
SELECT
    *,
    try_cast(regexp_extract(coalesce(fast_len, '20'), '^ *0*([1-9]\d{0,5}) *$', 1) AS INT) AS fast,
    try_cast(regexp_extract(coalesce(slow_len, '50'), '^ *0*([1-9]\d{0,5}) *$', 1) AS INT) AS slow
FROM watchlists
