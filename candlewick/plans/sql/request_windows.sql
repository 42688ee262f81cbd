-- Each backfill request's range; both dates are null if either is invalid.
WITH parsed AS (
    SELECT request_id, upper(symbol) AS symbol, [
        if(regexp_full_match(text, '\d{4}-\d\d?-\d\d?') AND text >= '0001',
           try_cast(text AS DATE), NULL)
        FOR text IN [
            start_text,
            coalesce(nullif(end_text, ''), (requested_at AT TIME ZONE 'UTC')::DATE::VARCHAR)
        ]
    ] AS dates
    FROM backfill_requests
)
SELECT
    request_id,
    symbol,
    if(list_count(dates) = 2, dates[1], NULL) AS start_date,
    if(list_count(dates) = 2, dates[2], NULL) AS end_date
FROM parsed
