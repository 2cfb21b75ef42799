-- Occurrences of each lower-case [a-z0-9_]+ word over all text lines.
SELECT word, count(*) AS count
FROM (SELECT unnest(regexp_split_to_array(lower(line), '[^a-z0-9_]+')) AS word FROM text_lines)
WHERE word <> ''
GROUP BY word
