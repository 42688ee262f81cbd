-- The positions of the parallel-array feed. Cells are JSON text, so a quoted number is no number.
-- uses: responses
WITH bodies AS (
    SELECT
        payload_id,
        json_extract(document, '$.t[*]') AS t,
        json_extract(document, '$.o[*]') AS o,
        json_extract(document, '$.h[*]') AS h,
        json_extract(document, '$.l[*]') AS l,
        json_extract(document, '$.c[*]') AS c,
        json_extract(document, '$.v[*]') AS v,
        coalesce(json_type(document, '$.v'), 'NULL') = 'NULL' AS without_volume
    FROM responses
    WHERE feed = 'column_arrays' AND json_extract_string(document, '$.s') = 'ok'
),
positions AS (
    SELECT
        payload_id,
        unnest(t)::VARCHAR AS seconds,
        [unnest(o), unnest(h), unnest(l), unnest(c), unnest(c), unnest(v)] AS entries
    FROM bodies
    WHERE [len(o), len(h), len(l), len(c)] = [len(t), len(t), len(t), len(t)]
        AND (without_volume OR len(v) = len(t))
)
SELECT
    payload_id,
    seconds AS epoch_text,
    86400 AS per_day,
    [entry::VARCHAR FOR entry IN entries] AS cells
FROM positions
