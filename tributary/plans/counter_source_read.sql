-- Each counter tick once.
SELECT DISTINCT source_id, n, emitted_at FROM counter_ticks
