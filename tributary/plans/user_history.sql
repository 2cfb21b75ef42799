-- Each user's versions by update time; of records with an equal time the last to arrive counts.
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
),
points AS (
    SELECT * FROM rows WHERE user_id IS NOT NULL AND update_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, update_time ORDER BY broker_ts DESC, src_partition DESC, src_offset DESC) = 1
),
starts AS (
    SELECT * FROM points
    WINDOW w AS (PARTITION BY user_id ORDER BY update_time)
    QUALIFY row_number() OVER w = 1
         OR (name, age, sex, create_time) IS DISTINCT FROM (lag(name) OVER w, lag(age) OVER w, lag(sex) OVER w, lag(create_time) OVER w)
)
SELECT user_id, row_number() OVER w::INTEGER AS version_no, update_time AS valid_from, lead(update_time) OVER w AS valid_to,
       name, age, sex, create_time
FROM starts WINDOW w AS (PARTITION BY user_id ORDER BY update_time)
