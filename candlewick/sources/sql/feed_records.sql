-- The records of all feeds with their values; reason is null for a bar.
-- uses: responses, csv_records, column_array_records, map_records, row_array_records
WITH cut AS (
    FROM csv_records
    UNION ALL BY NAME FROM column_array_records
    UNION ALL BY NAME FROM map_records
    UNION ALL BY NAME FROM row_array_records
),
converted AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(epoch_text, ' *[+-]?\d+ *') THEN
            floor(try_cast(epoch_text AS BIGINT) / per_day)
        END AS epoch_day,
        [
            if(regexp_full_match(cell, ' *[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|Infinity) *'),
               try_cast(cell AS DOUBLE), NULL)
            FOR cell IN cells
        ] AS numbers
    FROM cut
)
SELECT
    payload_id, symbol, fetched_at, request_id, feed, attempt, page, record_key, record,
    CASE
        WHEN regexp_full_match(day_text, '\d{4}-\d\d-\d\d') AND day_text >= '0001'
            THEN try_cast(day_text AS DATE)
        WHEN epoch_day BETWEEN -719162 AND 2932896 THEN DATE '1970-01-01' + epoch_day::INTEGER
    END AS date,
    numbers[1] AS open,
    numbers[2] AS high,
    numbers[3] AS low,
    numbers[4] AS close,
    numbers[5] AS adj_close,
    try_cast(numbers[6] AS BIGINT) AS volume,
    CASE
        WHEN cells IS NULL THEN 'shape'
        WHEN date IS NULL THEN 'date'
        WHEN record_key IS NOT NULL AND list_count(numbers) < 6 THEN 'number'
    END AS reason
FROM converted JOIN responses USING (payload_id)
