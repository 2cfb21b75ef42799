-- Envelopes with items but no area on arrival, with the first later version that lists their country.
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
env AS (
    SELECT source, src_partition, src_offset, broker_ts, value::JSON AS j
    FROM (SELECT DISTINCT 'main' AS source, src_partition::BIGINT AS src_partition, src_offset, broker_ts, value FROM envelope_msgs
          UNION ALL SELECT DISTINCT 'early', src_partition, src_offset, broker_ts, value FROM early_envelopes)
    WHERE value IS NOT NULL AND json_valid(value) AND json_type(value::JSON) = 'OBJECT'
),
accepted AS (
    SELECT source, src_partition, src_offset, broker_ts, j ->> '$.countryCode' AS country_code, json_array_length(j, '$.data')::INTEGER AS items
    FROM env
    WHERE json_type(j, '$.data') = 'ARRAY' AND json_array_length(j, '$.data') > 0
      AND len(list_filter(json_extract(j, '$.data[*]'), lambda x: json_type(x) <> 'OBJECT')) = 0
),
tagged AS (
    SELECT a.*, v.version_no AS arrival_version FROM accepted a ASOF LEFT JOIN versions v ON a.broker_ts >= v.valid_from
),
missing AS (
    SELECT t.* FROM tagged t LEFT JOIN country_map m ON t.arrival_version = m.version_no AND t.country_code = m.country
    WHERE m.area IS NULL
),
later AS (SELECT m.*, v.valid_from FROM country_map m JOIN versions v USING (version_no))
SELECT t.source, t.src_partition, t.src_offset, t.country_code, t.items, l.version_no, l.area, l.valid_from AS mapped_from
FROM missing t LEFT JOIN later l ON t.country_code = l.country AND l.valid_from > t.broker_ts
QUALIFY row_number() OVER (PARTITION BY t.source, t.src_partition, t.src_offset ORDER BY l.version_no) = 1
