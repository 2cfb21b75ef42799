-- Envelopes that cannot be flattened, with the first reason that applies.
WITH records AS (SELECT DISTINCT * FROM envelope_msgs),
parsed AS (
    SELECT src_partition, src_offset, value,
           CASE WHEN value IS NOT NULL AND json_valid(value) AND json_type(value::JSON) = 'OBJECT' THEN value::JSON END AS j
    FROM records
)
SELECT src_partition, src_offset,
       CASE WHEN j IS NULL THEN 'bad_json'
            WHEN json_type(j, '$.data') IS DISTINCT FROM 'ARRAY' THEN 'no_data'
            ELSE 'bad_item' END AS reason,
       value
FROM parsed
WHERE j IS NULL
   OR json_type(j, '$.data') IS DISTINCT FROM 'ARRAY'
   OR len(list_filter(json_extract(j, '$.data[*]'), lambda x: json_type(x) <> 'OBJECT')) > 0
