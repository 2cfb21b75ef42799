-- Keyed lines that met an already closed 3-second window, with the watermark they met.
WITH p AS (
    SELECT line_id, arrived_at,
           CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ',+$', '') = '' THEN [] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS parts
    FROM keyed_lines
),
parsed AS (
    SELECT line_id, arrived_at, parts[1] AS key,
           CASE WHEN len(parts) >= 2 AND regexp_full_match(parts[2], '[+-]?[0-9]+') THEN TRY_CAST(parts[2] AS BIGINT) END AS ms
    FROM p
),
marked AS (
    SELECT *, greatest(0, coalesce(max(ms) OVER (ORDER BY arrived_at, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) - 10000 AS wm,
           (floor(ms / 3000) * 3000)::BIGINT AS ws
    FROM parsed WHERE ms IS NOT NULL
)
SELECT line_id, key, ms, wm AS watermark_ms FROM marked WHERE wm >= ws + 2999
