-- The lines of both CSV feeds, cut into a day and six cells.
-- uses: responses
WITH bodies AS (
    SELECT
        payload_id,
        regexp_split_to_array(body, '\r?\n') AS lines,
        string_split(lines[1], ',') AS header,
        CASE feed WHEN 'csv' THEN list_position(header, 'Date') ELSE 1 END AS date_at,
        ['Open', 'High', 'Low', 'Close', if(feed = 'csv', 'Close', 'Adj Close'), 'Volume'] AS names
    FROM responses
    WHERE usable AND feed IN ('csv', 'adjusted_csv')
),
lines AS (
    SELECT payload_id, header, date_at, names, string_split(unnest(lines[2:]), ',') AS fields
    FROM bodies
    WHERE date_at > 0 AND list_has_all(header, names)
)
SELECT
    payload_id,
    fields[date_at] AS day_text,
    [fields[list_position(header, name)] FOR name IN names] AS cells
FROM lines
