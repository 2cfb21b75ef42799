-- One copy of each distinct tick per consumer 0 to 3.
SELECT c.consumer::INTEGER AS consumer, t.source_id, t.n
FROM (SELECT DISTINCT source_id, n, emitted_at FROM counter_ticks) t, (SELECT unnest(range(4)) AS consumer) c
