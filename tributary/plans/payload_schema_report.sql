-- Paths and types of all values in the payloads of the three topics.
WITH records AS (
    SELECT DISTINCT 'audit' AS topic, src_partition, src_offset, broker_ts, value FROM audit_msgs
    UNION ALL SELECT DISTINCT 'envelope', src_partition, src_offset, broker_ts, value FROM envelope_msgs
    UNION ALL SELECT DISTINCT 'user', src_partition, src_offset, broker_ts, value FROM user_msgs
),
objects AS (SELECT * FROM records WHERE json_valid(value) AND json_type(value::JSON) = 'OBJECT'),
found AS (
    SELECT o.topic, o.src_partition, o.src_offset, o.broker_ts, regexp_replace(t.fullkey, '\[[0-9]+\]', '[]', 'g') AS path,
           CASE WHEN t.type IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN 'number' WHEN t.type = 'VARCHAR' THEN 'string' ELSE lower(t.type) END AS json_type
    FROM objects o, json_tree(o.value) t
)
SELECT topic, path, json_type, count(DISTINCT (src_partition, src_offset)) AS records, count(*) AS occurrences,
       min(broker_ts) AS first_seen, max(broker_ts) AS last_seen
FROM found GROUP BY topic, path, json_type
