-- Ticks of even and odd sources merged, copies kept.
SELECT source_id, n, emitted_at FROM counter_ticks WHERE source_id % 2 = 0
UNION ALL SELECT source_id, n, emitted_at FROM counter_ticks WHERE source_id % 2 <> 0
