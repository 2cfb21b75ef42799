-- The whole row of each user's last arriving record.
WITH records AS (SELECT DISTINCT * FROM user_msgs),
obj AS (
    SELECT *, value::JSON AS j FROM records
    WHERE json_valid(value) AND json_type(value::JSON) = 'OBJECT'
),
rows AS (
    SELECT broker_ts, src_partition, src_offset,
           j ->> '$.userId' AS user_id, j ->> '$.name' AS name, j ->> '$.age' AS age, j ->> '$.sex' AS sex,
           CASE WHEN json_type(j, '$.createTime') IN ('BIGINT', 'UBIGINT') THEN make_timestamp((j ->> '$.createTime')::BIGINT * 1000) END AS create_time,
           CASE WHEN json_type(j, '$.updateTime') IN ('BIGINT', 'UBIGINT') THEN make_timestamp((j ->> '$.updateTime')::BIGINT * 1000) END AS update_time
    FROM obj
)
SELECT user_id, name, age, sex, create_time, update_time
FROM rows
WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY broker_ts DESC, src_partition DESC, src_offset DESC) = 1
