-- Current users paired with each of their side-file cities.
WITH records AS (SELECT DISTINCT * FROM user_msgs),
obj AS (
    SELECT *, value::JSON AS j FROM records
    WHERE value IS NOT NULL AND json_valid(value) AND json_type(value::JSON) = 'OBJECT'
),
current_users AS (
    SELECT j ->> '$.userId' AS user_id, j ->> '$.name' AS name FROM obj
    WHERE j ->> '$.userId' IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY j ->> '$.userId' ORDER BY broker_ts DESC, src_partition DESC, src_offset DESC) = 1
),
cities AS (SELECT user_id::VARCHAR AS user_id, city FROM user_cities)
SELECT u.user_id, u.name, c.city
FROM current_users u JOIN cities c ON u.user_id = c.user_id
