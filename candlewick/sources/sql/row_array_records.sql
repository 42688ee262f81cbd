-- The elements of the positional feed; cells are null unless an element has six items.
-- uses: responses
WITH elements AS (
    SELECT
        payload_id,
        unnest(json_extract(document, '$[*]')) AS record,
        generate_subscripts(json_extract(document, '$[*]'), 1) - 1 AS place
    FROM responses
    WHERE feed = 'row_arrays' AND json_type(document) = 'ARRAY'
)
SELECT
    payload_id,
    place::VARCHAR AS record_key,
    record,
    json_extract_string(record, '$[0]') AS epoch_text,
    86400000 AS per_day,
    CASE WHEN json_array_length(record) >= 6 THEN
        json_extract_string(record, ['$[1]', '$[2]', '$[3]', '$[4]', '$[4]', '$[5]'])
    END AS cells
FROM elements
