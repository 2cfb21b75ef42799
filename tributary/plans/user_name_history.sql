-- Per user, every name received, newest first.
WITH records AS (SELECT DISTINCT * FROM user_msgs),
obj AS (
    SELECT *, value::JSON AS j FROM records
    WHERE value IS NOT NULL AND json_valid(value) AND json_type(value::JSON) = 'OBJECT'
),
rows AS (SELECT broker_ts, src_partition, src_offset, j ->> '$.userId' AS user_id, j ->> '$.name' AS name FROM obj)
SELECT user_id, list(name ORDER BY broker_ts DESC, src_partition DESC, src_offset DESC) AS names
FROM rows WHERE user_id IS NOT NULL AND name IS NOT NULL
GROUP BY user_id
