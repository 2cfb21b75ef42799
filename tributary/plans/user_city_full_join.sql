-- Current users and side-file cities, unmatched rows of both sides kept.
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
, current_users AS (
    SELECT user_id, name FROM rows WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY broker_ts DESC, src_partition DESC, src_offset DESC) = 1
),
cities AS (SELECT user_id::VARCHAR AS user_id, city FROM user_cities)
SELECT coalesce(u.user_id, c.user_id) AS user_id, c.city, u.name
FROM current_users u FULL OUTER JOIN cities c ON u.user_id = c.user_id
