-- Dimension snapshot versions: usable polls whose content differs from the version in force.
WITH polls AS (SELECT DISTINCT * FROM region_polls),
per_poll AS (
    SELECT poll_id, min(polled_at) AS polled_at,
           list_sort(list(DISTINCT {'area': area, 'countries': countries}) FILTER (WHERE area IS NOT NULL)) AS content
    FROM polls GROUP BY poll_id
),
usable AS (SELECT * FROM per_poll WHERE len(content) > 0),
marked AS (SELECT *, lag(content) OVER (ORDER BY polled_at, poll_id) AS prev FROM usable),
changes AS (SELECT * FROM marked WHERE prev IS NULL OR prev <> content)
SELECT (row_number() OVER (ORDER BY polled_at, poll_id))::INTEGER AS version_no,
       poll_id,
       polled_at AS valid_from,
       lead(polled_at) OVER (ORDER BY polled_at, poll_id) AS valid_to,
       len(content)::INTEGER AS areas
FROM changes
