-- Sum of all distinct ticks per 2-second window of emission time.
WITH ticks AS (SELECT DISTINCT source_id, n, emitted_at FROM counter_ticks)
SELECT make_timestamp((floor(epoch_us(emitted_at) / 2000000) * 2000000)::BIGINT) AS window_start,
       make_timestamp((floor(epoch_us(emitted_at) / 2000000) * 2000000 + 2000000)::BIGINT) AS window_end,
       sum(n)::BIGINT AS total
FROM ticks
GROUP BY ALL
