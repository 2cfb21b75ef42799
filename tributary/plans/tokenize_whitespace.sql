-- Tokens split at each single ASCII whitespace character; an empty line gives one empty token.
WITH lines AS (
    SELECT file_name, line_no, line,
           regexp_replace(line, '[ \t\n\x0B\f\r]+$', '') AS stripped
    FROM text_lines
),
tokens AS (
    SELECT file_name, line_no,
           CASE WHEN line = '' THEN ['']
                WHEN stripped = '' THEN []::VARCHAR[]
                ELSE regexp_split_to_array(stripped, '[ \t\n\x0B\f\r]') END AS toks
    FROM lines
)
SELECT file_name, line_no, (generate_subscripts(toks, 1) - 1)::INTEGER AS pos, unnest(toks) AS token
FROM tokens
