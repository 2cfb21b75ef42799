-- Each distinct tick with its value plus one and a str_ label.
SELECT source_id, n, n + 1 AS n_plus_one, 'str_' || n::VARCHAR AS label
FROM (SELECT DISTINCT source_id, n, emitted_at FROM counter_ticks)
