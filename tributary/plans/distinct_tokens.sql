-- Distinct lower-cased whitespace tokens of all lines.
WITH lines AS (
    SELECT lower(line) AS line, regexp_replace(lower(line), '[ \t\n\x0B\f\r]+$', '') AS stripped FROM text_lines
)
SELECT DISTINCT unnest(CASE WHEN line = '' THEN ['']
                            WHEN stripped = '' THEN []::VARCHAR[]
                            ELSE regexp_split_to_array(stripped, '[ \t\n\x0B\f\r]') END) AS token
FROM lines
