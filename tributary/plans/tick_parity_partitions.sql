-- Each distinct tick with its partition: the non-negative remainder of n by 2.
SELECT source_id, n, (((n % 2) + 2) % 2)::INTEGER AS partition_id
FROM (SELECT DISTINCT source_id, n, emitted_at FROM counter_ticks)
