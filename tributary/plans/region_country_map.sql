-- One row per (version, country): the greatest area listing the country in that version.
WITH polls AS (SELECT DISTINCT * FROM region_polls),
per_poll AS (
    SELECT poll_id, min(polled_at) AS polled_at,
           list_sort(list(DISTINCT {'area': area, 'countries': countries}) FILTER (WHERE area IS NOT NULL)) AS content
    FROM polls GROUP BY poll_id
),
usable AS (SELECT * FROM per_poll WHERE len(content) > 0),
marked AS (SELECT *, lag(content) OVER (ORDER BY polled_at, poll_id) AS prev FROM usable),
versions AS (
    SELECT (row_number() OVER (ORDER BY polled_at, poll_id))::INTEGER AS version_no, content
    FROM marked WHERE prev IS NULL OR prev <> content
),
pairs AS (SELECT version_no, unnest(content) AS p FROM versions),
codes AS (
    SELECT version_no, p.area AS area,
           CASE WHEN p.countries = '' THEN ['']
                WHEN regexp_replace(p.countries, ',+$', '') = '' THEN []
                ELSE string_split(regexp_replace(p.countries, ',+$', ''), ',') END AS cs
    FROM pairs WHERE p.countries IS NOT NULL
)
SELECT version_no, country, max(area) AS area
FROM (SELECT version_no, area, unnest(cs) AS country FROM codes)
GROUP BY version_no, country
