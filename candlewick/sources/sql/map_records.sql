-- The entries of both date-map feeds; cells are null if an entry is not an object.
-- uses: responses
WITH layouts(feed, series, names) AS (
    VALUES
        ('crypto_map', '$."Time Series (Digital Currency Daily)"', [
            '1a. open (USD)', '2a. high (USD)', '3a. low (USD)', '4a. close (USD)',
            '4a. close (USD)', '5. volume'
        ]),
        ('equity_map', '$."Time Series (Daily)"', [
            '1. open', '2. high', '3. low', '4. close', '5. adjusted close', '6. volume'
        ])
),
bodies AS (
    SELECT payload_id, names, json_extract(document, series) AS entries
    FROM responses JOIN layouts USING (feed)
),
entries AS (
    SELECT
        payload_id,
        names,
        unnest(json_keys(entries)) AS record_key,
        unnest(json_extract(entries, '$.*')) AS record,
        generate_subscripts(json_keys(entries), 1) AS place
    FROM bodies
    WHERE json_type(entries) = 'OBJECT'
),
fields AS (
    SELECT *, [
        if(list_contains(json_keys(record), name),
           coalesce(json_extract_string(record, '/' || name), 'null'), NULL)
        FOR name IN names
    ] AS found
    FROM entries
    QUALIFY place = max(place) OVER (PARTITION BY payload_id, record_key)
)
SELECT
    payload_id,
    record_key,
    record,
    record_key AS day_text,
    CASE WHEN json_type(record) = 'OBJECT' THEN
        [coalesce(found[i], if(i = 5, found[4], NULL), '0') FOR i IN range(1, 7)]
    END AS cells
FROM fields
