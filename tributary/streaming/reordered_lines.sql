-- Each parsed line with its 3-second window, its place there by event time, and whether it came too late.
WITH p AS (
    SELECT line_id, arrived_at,
           CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ',+$', '') = '' THEN [] ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS parts
    FROM burst_lines
),
parsed AS (
    SELECT line_id, arrived_at, parts[1] AS key, TRY_CAST(parts[2] AS BIGINT) AS ms
    FROM p WHERE len(parts) >= 2 AND regexp_full_match(parts[2], '[+-]?[0-9]+')
),
placed AS (
    SELECT line_id, key, ms, ms::HUGEINT - ((ms::HUGEINT % 3000) + 3000) % 3000 AS ws,
           greatest(0, coalesce(max(ms) OVER (ORDER BY arrived_at, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)) - 10000 AS wm
    FROM parsed WHERE ms IS NOT NULL
),
marked AS (SELECT *, wm >= least(ws + 2999, 9223372036854775807) AS late FROM placed)
SELECT line_id, key, ms, TRY_CAST(ws AS BIGINT) AS window_start_ms, late,
       CASE WHEN NOT late THEN row_number() OVER (PARTITION BY key, ws, late ORDER BY ms, line_id) END::INTEGER AS position,
       CASE WHEN NOT late THEN count(*) OVER (PARTITION BY key, ws, late) END AS window_rows
FROM marked
