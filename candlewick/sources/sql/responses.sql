-- Each response once. DuckDB also takes trailing commas and bare NaN or Infinity for JSON, so those
-- are looked for outside the strings.
SELECT
    * REPLACE (upper(symbol) AS symbol),
    coalesce(status = 200 AND body <> '', false) AS usable,
    usable AND feed NOT IN ('csv', 'adjusted_csv') AND (
        NOT json_valid(body)
        OR regexp_matches(
            regexp_replace(body, '"(?:[^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf'
        )
    ) AS garbled,
    CASE WHEN usable AND NOT garbled THEN try_cast(body AS JSON) END AS document
FROM (SELECT DISTINCT * FROM payloads)
