-- For each applied user record: whether it inserted the user and which fields changed.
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
, applied AS (
    SELECT *,
        lag(name) OVER w AS p_name, lag(age) OVER w AS p_age, lag(sex) OVER w AS p_sex,
        lag(create_time) OVER w AS p_create, lag(update_time) OVER w AS p_update,
        row_number() OVER w = 1 AS is_insert
    FROM rows WHERE user_id IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY broker_ts, src_partition, src_offset)
)
SELECT src_partition, src_offset, user_id, is_insert,
       CASE WHEN is_insert THEN []::VARCHAR[] ELSE list_filter([
           CASE WHEN name IS DISTINCT FROM p_name THEN 'name' END,
           CASE WHEN age IS DISTINCT FROM p_age THEN 'age' END,
           CASE WHEN sex IS DISTINCT FROM p_sex THEN 'sex' END,
           CASE WHEN create_time IS DISTINCT FROM p_create THEN 'create_time' END,
           CASE WHEN update_time IS DISTINCT FROM p_update THEN 'update_time' END], lambda c: c IS NOT NULL) END AS changed
FROM applied
