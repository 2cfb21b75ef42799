-- Number of distinct ticks per source and 5-second window of emission time.
WITH ticks AS (SELECT DISTINCT source_id, n, emitted_at FROM counter_ticks)
SELECT source_id,
       make_timestamp((floor(epoch_us(emitted_at) / 5000000) * 5000000)::BIGINT) AS window_start,
       make_timestamp((floor(epoch_us(emitted_at) / 5000000) * 5000000 + 5000000)::BIGINT) AS window_end,
       count(*) AS tick_count
FROM ticks GROUP BY ALL
