-- Each audit record once, numbered by arrival.
SELECT src_partition, src_offset, broker_ts, value,
       row_number() OVER (ORDER BY broker_ts, src_partition, src_offset) AS arrival_rank
FROM (SELECT DISTINCT * FROM audit_msgs)
