-- What each topic, partition and hour holds, every record once.
WITH records AS (
    SELECT DISTINCT 'audit' AS topic, src_partition, src_offset, broker_ts, value FROM audit_msgs
    UNION ALL SELECT DISTINCT 'envelope', src_partition, src_offset, broker_ts, value FROM envelope_msgs
    UNION ALL SELECT DISTINCT 'user', src_partition, src_offset, broker_ts, value FROM user_msgs
)
SELECT topic, src_partition, date_trunc('hour', broker_ts) AS hour_start, count(*) AS records,
       count(*) FILTER (value IS NULL) AS null_payloads, coalesce(sum(strlen(value)), 0)::BIGINT AS payload_bytes,
       min(src_offset) AS first_offset, max(src_offset) AS last_offset
FROM records GROUP BY ALL
