-- Lower-case [a-z0-9_]+ words of each line with their position.
WITH w AS (
    SELECT file_name, line_no, list_filter(regexp_split_to_array(lower(line), '[^a-z0-9_]+'), lambda x: x <> '') AS words
    FROM text_lines
)
SELECT file_name, line_no, (generate_subscripts(words, 1) - 1)::INTEGER AS pos, unnest(words) AS word FROM w
