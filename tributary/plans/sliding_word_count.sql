-- Whitespace tokens counted per 2-second window sliding by 1 second of arrival time.
WITH lines AS (
    SELECT arrived_at, line, regexp_replace(line, '[ \t\n\x0B\f\r]+$', '') AS stripped FROM text_lines
),
tokens AS (
    SELECT arrived_at,
           unnest(CASE WHEN line = '' THEN ['']
                       WHEN stripped = '' THEN []::VARCHAR[]
                       ELSE regexp_split_to_array(stripped, '[ \t\n\x0B\f\r]') END) AS word
    FROM lines
),
windows AS (
    SELECT word, floor(epoch_us(arrived_at) / 1000000)::BIGINT AS s FROM tokens
)
SELECT make_timestamp(w * 1000000) AS window_start, make_timestamp((w + 2) * 1000000) AS window_end, word, count(*) AS count
FROM (SELECT word, s AS w FROM windows UNION ALL SELECT word, s - 1 AS w FROM windows)
GROUP BY w, word
