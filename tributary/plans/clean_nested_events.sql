-- One cleaned record per item: item fields plus area and envelope dt, null members removed at any depth.
WITH polls AS (SELECT DISTINCT * FROM region_polls),
per_poll AS (
    SELECT poll_id, min(polled_at) AS polled_at,
           list_sort(list(DISTINCT {'area': area, 'countries': countries}) FILTER (WHERE area IS NOT NULL)) AS content
    FROM polls GROUP BY poll_id
),
usable AS (SELECT * FROM per_poll WHERE len(content) > 0),
marked AS (SELECT *, lag(content) OVER (ORDER BY polled_at, poll_id) AS prev FROM usable),
versions AS (
    SELECT (row_number() OVER (ORDER BY polled_at, poll_id))::INTEGER AS version_no, polled_at AS valid_from, content
    FROM marked WHERE prev IS NULL OR prev <> content
),
pairs AS (SELECT version_no, unnest(content) AS p FROM versions),
codes AS (
    SELECT version_no, p.area AS area,
           CASE WHEN p.countries = '' THEN ['']
                WHEN regexp_replace(p.countries, ',+$', '') = '' THEN []
                ELSE string_split(regexp_replace(p.countries, ',+$', ''), ',') END AS cs
    FROM pairs WHERE p.countries IS NOT NULL
),
country_map AS (
    SELECT version_no, country, max(area) AS area
    FROM (SELECT version_no, area, unnest(cs) AS country FROM codes) GROUP BY version_no, country
),
records AS (SELECT DISTINCT * FROM envelope_msgs),
env AS (
    SELECT src_partition, src_offset, broker_ts, value::JSON AS j FROM records
    WHERE value IS NOT NULL AND json_valid(value) AND json_type(value::JSON) = 'OBJECT'
),
accepted AS (
    SELECT src_partition, src_offset, broker_ts, j ->> '$.countryCode' AS country_code, j ->> '$.dt' AS dt, json_extract(j, '$.data[*]') AS items FROM env
    WHERE json_type(j, '$.data') = 'ARRAY'
      AND len(list_filter(json_extract(j, '$.data[*]'), lambda x: json_type(x) <> 'OBJECT')) = 0
),
tagged AS (
    SELECT a.*, v.version_no FROM accepted a ASOF LEFT JOIN versions v ON a.broker_ts >= v.valid_from
),
looked AS (
    SELECT t.*, m.area
    FROM tagged t LEFT JOIN country_map m ON t.version_no = m.version_no AND t.country_code = m.country
),
items AS (
    SELECT src_partition, src_offset, area, dt, country_code,
           unnest(items) AS item, (generate_subscripts(items, 1) - 1)::INTEGER AS item_index
    FROM looked
)
SELECT src_partition, src_offset, item_index, area,
       json_merge_patch(json_merge_patch('{}', item), json_object('area', area, 'dt', dt))::VARCHAR AS record
FROM items
