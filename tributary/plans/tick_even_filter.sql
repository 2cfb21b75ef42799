-- Distinct ticks whose value is even.
SELECT source_id, n, emitted_at FROM (SELECT DISTINCT source_id, n, emitted_at FROM counter_ticks) WHERE n % 2 = 0
