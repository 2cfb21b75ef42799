-- Every pair of known dimension areas and usable audit types.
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
SELECT a.area, t.type
FROM (SELECT DISTINCT area FROM region_polls WHERE area IS NOT NULL) a,
     (SELECT DISTINCT type FROM usable) t
