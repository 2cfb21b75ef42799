-- Each distinct tick tagged even or odd.
SELECT source_id, n, CASE WHEN n % 2 = 0 THEN 'even' ELSE 'odd' END AS tag
FROM (SELECT DISTINCT source_id, n, emitted_at FROM counter_ticks)
