-- Each decoded user record as an Info{...} log line; nulls print as null.
WITH records AS (SELECT DISTINCT * FROM user_msgs),
obj AS (
    SELECT *, value::JSON AS j FROM records
    WHERE value IS NOT NULL AND json_valid(value) AND json_type(value::JSON) = 'OBJECT'
)
SELECT src_partition, src_offset,
       'Info{userId=' || coalesce(j ->> '$.userId', 'null')
       || ', name=''' || coalesce(j ->> '$.name', 'null')
       || ''', sex=''' || coalesce(j ->> '$.sex', 'null')
       || ''', age=' || coalesce(j ->> '$.age', 'null')
       || ', createTime=' || CASE WHEN json_type(j, '$.createTime') IN ('BIGINT', 'UBIGINT') THEN j ->> '$.createTime' ELSE 'null' END
       || ', updateTime=' || CASE WHEN json_type(j, '$.updateTime') IN ('BIGINT', 'UBIGINT') THEN j ->> '$.updateTime' ELSE 'null' END
       || '}' AS line
FROM obj
