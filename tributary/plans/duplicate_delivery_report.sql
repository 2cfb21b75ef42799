-- Replays and repeated payloads per landed topic.
WITH landed AS (
    SELECT 'audit' AS topic, * FROM audit_msgs
    UNION ALL SELECT 'envelope', * FROM envelope_msgs
    UNION ALL SELECT 'user', * FROM user_msgs
),
records AS (SELECT DISTINCT * FROM landed),
r AS (
    SELECT topic, count(*) AS records, count(*) FILTER (WHERE value IS NULL) AS null_payloads,
           count(DISTINCT value) AS distinct_payloads
    FROM records GROUP BY topic
),
l AS (SELECT topic, count(*) AS landed_rows FROM landed GROUP BY topic)
SELECT topic, landed_rows, records, landed_rows - records AS replayed, null_payloads, distinct_payloads,
       records - null_payloads - distinct_payloads AS repeated_payloads
FROM l JOIN r USING (topic)
