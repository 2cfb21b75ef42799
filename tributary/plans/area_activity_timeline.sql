-- Items received and audit events done per area and minute, with running totals.
WITH audits AS (
    WITH records AS (
        SELECT DISTINCT src_partition, src_offset, broker_ts, value FROM audit_msgs
    ),
    fields AS (
        SELECT src_partition, src_offset, broker_ts, value,
               CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT' THEN TRUE ELSE FALSE END AS is_object,
               CASE WHEN json_valid(value) THEN value::JSON ->> '$.dt' END AS dt,
               CASE WHEN json_valid(value) THEN value::JSON ->> '$.type' END AS type,
               CASE WHEN json_valid(value) THEN value::JSON ->> '$.area' END AS area
        FROM records
    ),
    parts AS (
        SELECT *, regexp_extract(dt,
            '^[ \t]*([0-9]{1,9})-[ \t]*([0-9]{1,9})-[ \t]*([0-9]{1,9}) [ \t]*([0-9]{1,9}):[ \t]*([0-9]{1,9}):[ \t]*([0-9]{1,9})([^0-9]|$)',
            ['y', 'mo', 'd', 'h', 'mi', 's', 'rest']) AS p
        FROM fields
    ),
    timed AS (
        SELECT *,
            CASE WHEN p.y <> '' AND TRY_CAST(p.y AS BIGINT) BETWEEN 1 AND 9999 AND TRY_CAST(p.mo AS BIGINT) <= 1200000 THEN
                (date_diff('day', DATE '1970-01-01',
                    make_date(TRY_CAST(p.y AS BIGINT), 1, 1) + to_months((TRY_CAST(p.mo AS BIGINT) - 1)::INTEGER) + to_days((TRY_CAST(p.d AS BIGINT) - 1)::INTEGER))::BIGINT) * 86400000
                + ((TRY_CAST(p.h AS BIGINT) * 60 + TRY_CAST(p.mi AS BIGINT)) * 60 + TRY_CAST(p.s AS BIGINT)) * 1000
            ELSE 0 END AS event_ms
        FROM parts
    ),
    usable AS (
        SELECT * FROM timed
        WHERE value IS NOT NULL AND is_object AND dt IS NOT NULL AND event_ms <> 0
          AND type IS NOT NULL AND area IS NOT NULL
    )
    SELECT src_partition, src_offset, broker_ts, event_ms, type, area FROM usable
),
received AS (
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
    , scored AS (
        SELECT area, item ->> '$.type' AS item_type, TRY_CAST(item ->> '$.score' AS DOUBLE) AS score, dt FROM items
        WHERE area IS NOT NULL
    ), parts AS (
        SELECT *, regexp_extract(dt,
            '^[ \t]*([0-9]{1,9})-[ \t]*([0-9]{1,9})-[ \t]*([0-9]{1,9}) [ \t]*([0-9]{1,9}):[ \t]*([0-9]{1,9}):[ \t]*([0-9]{1,9})([^0-9]|$)',
            ['y', 'mo', 'd', 'h', 'mi', 's', 'rest']) AS p
        FROM scored
    ),
    timed AS (
        SELECT *,
            CASE WHEN p.y <> '' AND TRY_CAST(p.y AS BIGINT) BETWEEN 1 AND 9999 AND TRY_CAST(p.mo AS BIGINT) <= 1200000 THEN
                (date_diff('day', DATE '1970-01-01',
                    make_date(TRY_CAST(p.y AS BIGINT), 1, 1) + to_months((TRY_CAST(p.mo AS BIGINT) - 1)::INTEGER) + to_days((TRY_CAST(p.d AS BIGINT) - 1)::INTEGER))::BIGINT) * 86400000
                + ((TRY_CAST(p.h AS BIGINT) * 60 + TRY_CAST(p.mi AS BIGINT)) * 60 + TRY_CAST(p.s AS BIGINT)) * 1000
            ELSE 0 END AS event_ms
        FROM parts
    )
    SELECT area, event_ms FROM timed WHERE event_ms <> 0
),
minutes AS (
    SELECT area, (floor(event_ms / 60000) * 60000)::BIGINT AS minute_ms, sum(item)::BIGINT AS items, sum(1 - item)::BIGINT AS audits
    FROM (SELECT area, event_ms, 1 AS item FROM received UNION ALL SELECT area, event_ms, 0 FROM audits)
    GROUP BY ALL
)
SELECT *, (sum(items) OVER so_far)::BIGINT AS items_so_far, (sum(audits) OVER so_far)::BIGINT AS audits_so_far
FROM minutes WINDOW so_far AS (PARTITION BY area ORDER BY minute_ms)
