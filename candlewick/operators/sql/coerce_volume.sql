-- DuckDB's cast from a double to an integer rounds half to even.
SELECT
    raw_volume,
    count(*) AS staged_rows,
    CASE WHEN regexp_full_match(raw_volume, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') THEN
        try_cast(try_cast(raw_volume AS DOUBLE) AS BIGINT)
    END AS volume
FROM (SELECT volume AS raw_volume FROM staged_bars)
GROUP BY raw_volume
