-- User records the strict sync refuses, with the reason and the missing keys.
WITH records AS (SELECT DISTINCT * FROM user_msgs),
checked AS (
    SELECT src_partition, src_offset, value,
           CASE WHEN value IS NOT NULL AND json_valid(value) AND json_type(value::JSON) = 'OBJECT' THEN value::JSON END AS j
    FROM records
),
missing AS (
    SELECT *, CASE WHEN j IS NULL THEN [] ELSE list_filter(['userId', 'name', 'age', 'sex', 'createTime', 'updateTime'], lambda k: NOT list_contains(json_keys(j), k)) END AS miss
    FROM checked
)
SELECT src_partition, src_offset,
       CASE WHEN j IS NULL THEN 'bad_json' WHEN len(miss) > 0 THEN 'missing_field' ELSE 'null_key' END AS reason,
       CASE WHEN j IS NOT NULL AND len(miss) > 0 THEN miss ELSE []::VARCHAR[] END AS missing,
       value
FROM missing
WHERE j IS NULL OR len(miss) > 0 OR j ->> '$.userId' IS NULL
