-- The first two records received for each user.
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
SELECT user_id, rank::INTEGER AS rank, src_partition, src_offset, update_time
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY broker_ts, src_partition, src_offset) AS rank
      FROM rows WHERE user_id IS NOT NULL)
WHERE rank <= 2
