-- Header fields and item count of each envelope that is one JSON object.
WITH records AS (SELECT DISTINCT * FROM envelope_msgs),
env AS (
    SELECT src_partition, src_offset, value::JSON AS j FROM records
    WHERE value IS NOT NULL AND json_valid(value) AND json_type(value::JSON) = 'OBJECT'
)
SELECT src_partition, src_offset, j ->> '$.dt' AS dt, j ->> '$.countryCode' AS country_code,
       CASE WHEN json_type(j, '$.data') = 'ARRAY' THEN json_array_length(j, '$.data')::INTEGER END AS item_count,
       coalesce(json_type(j, '$.data') = 'ARRAY' AND json_array_length(j, '$.data') > 0, FALSE) AS has_items
FROM env
