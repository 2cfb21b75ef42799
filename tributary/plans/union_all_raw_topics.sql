-- All landed rows of the three topics labelled by topic, copies kept.
SELECT 'audit' AS topic, src_partition, src_offset, broker_ts, value FROM audit_msgs
UNION ALL SELECT 'envelope', src_partition, src_offset, broker_ts, value FROM envelope_msgs
UNION ALL SELECT 'user', src_partition, src_offset, broker_ts, value FROM user_msgs
