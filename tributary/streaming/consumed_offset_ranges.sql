-- Runs of consecutive offsets per topic and partition, with repeated rows and the gap before each.
WITH landed AS (
    SELECT 'audit' AS topic, src_partition, src_offset FROM audit_msgs
    UNION ALL SELECT 'envelope', src_partition, src_offset FROM envelope_msgs
    UNION ALL SELECT 'user', src_partition, src_offset FROM user_msgs
),
offsets AS (SELECT topic, src_partition, src_offset, count(*) AS n FROM landed GROUP BY ALL),
runs AS (SELECT *, src_offset - row_number() OVER (PARTITION BY topic, src_partition ORDER BY src_offset) AS run FROM offsets),
ranges AS (
    SELECT topic, src_partition, min(src_offset) AS first_offset, max(src_offset) AS last_offset, count(*) AS records,
           (sum(n) - count(*))::BIGINT AS replayed
    FROM runs GROUP BY topic, src_partition, run
)
SELECT *, first_offset - lag(last_offset) OVER (PARTITION BY topic, src_partition ORDER BY first_offset) - 1 AS missing_before FROM ranges
