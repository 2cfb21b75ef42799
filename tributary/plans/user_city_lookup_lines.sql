-- Every user record as 'userId,city' with the greatest non-null city of the side file.
WITH records AS (SELECT DISTINCT * FROM user_msgs),
obj AS (
    SELECT *, value::JSON AS j FROM records
    WHERE value IS NOT NULL AND json_valid(value) AND json_type(value::JSON) = 'OBJECT'
),
rows AS (
    SELECT broker_ts, src_partition, src_offset, j,
           j ->> '$.userId' AS user_id, j ->> '$.name' AS name, j ->> '$.age' AS age, j ->> '$.sex' AS sex,
           CASE WHEN json_type(j, '$.createTime') IN ('BIGINT', 'UBIGINT') THEN make_timestamp((j ->> '$.createTime')::BIGINT * 1000) END AS create_time,
           CASE WHEN json_type(j, '$.updateTime') IN ('BIGINT', 'UBIGINT') THEN make_timestamp((j ->> '$.updateTime')::BIGINT * 1000) END AS update_time
    FROM obj
)
, lookup AS (SELECT user_id::VARCHAR AS user_id, max(city) AS city FROM user_cities GROUP BY 1)
SELECT r.src_partition, r.src_offset, r.user_id || ',' || coalesce(l.city, 'null') AS line
FROM rows r LEFT JOIN lookup l ON r.user_id = l.user_id
WHERE r.user_id IS NOT NULL
