-- Parsed keyed-line event times as text to the millisecond and to the second.
WITH p AS (
    SELECT line_id,
           CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ',+$', '') = '' THEN [] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS parts
    FROM keyed_lines
),
parsed AS (
    SELECT line_id, CASE WHEN len(parts) >= 2 AND regexp_full_match(parts[2], '[+-]?[0-9]+') THEN TRY_CAST(parts[2] AS BIGINT) END AS ms FROM p
)
SELECT line_id, ms,
       CASE WHEN ms BETWEEN -62135596800000 AND 253402300799999 THEN strftime(make_timestamp(ms * 1000), '%Y-%m-%d %H:%M:%S.%g') END AS text_ms,
       CASE WHEN ms BETWEEN -62135596800000 AND 253402300799999 THEN strftime(make_timestamp(ms * 1000), '%Y-%m-%d %H:%M:%S') END AS text_s
FROM parsed WHERE ms IS NOT NULL
