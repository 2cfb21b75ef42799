-- The two highest-scored items of each country, ties by arrival then item index.
WITH records AS (SELECT DISTINCT * FROM envelope_msgs),
env AS (
    SELECT src_partition, src_offset, broker_ts, value::JSON AS j FROM records
    WHERE value IS NOT NULL AND json_valid(value) AND json_type(value::JSON) = 'OBJECT'
      AND json_type(value::JSON, '$.data') = 'ARRAY'
      AND len(list_filter(json_extract(value::JSON, '$.data[*]'), lambda x: json_type(x) <> 'OBJECT')) = 0
),
items AS (
    SELECT src_partition, src_offset, broker_ts, j ->> '$.countryCode' AS country_code,
           unnest(json_extract(j, '$.data[*]')) AS item,
           generate_subscripts(json_extract(j, '$.data[*]'), 1) - 1 AS item_index
    FROM env
),
scored AS (
    SELECT *, TRY_CAST(item ->> '$.score' AS DOUBLE) AS score FROM items
)
SELECT country_code, rank::INTEGER AS rank, src_partition, src_offset, item_index::INTEGER AS item_index, score
FROM (
    SELECT *, row_number() OVER (PARTITION BY country_code ORDER BY score DESC, broker_ts, src_partition, src_offset, item_index) AS rank
    FROM scored WHERE country_code IS NOT NULL AND score IS NOT NULL
)
WHERE rank <= 2
