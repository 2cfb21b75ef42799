-- The first three user records to arrive, payload unchanged.
SELECT arrival_rank::INTEGER AS arrival_rank, src_partition, src_offset, value
FROM (SELECT *, row_number() OVER (ORDER BY broker_ts, src_partition, src_offset) AS arrival_rank FROM (SELECT DISTINCT * FROM user_msgs))
WHERE arrival_rank <= 3
