SELECT window_seconds,
       block_size,
       ts // window_seconds * window_seconds AS window_start,
       x // block_size * block_size AS block_x,
       y // block_size * block_size AS block_y,
       count(*) AS landing_count,
       count(DISTINCT bee_id) AS bee_count
FROM (
    SELECT *, unnest([1, 5, 10]) AS block_size
    FROM (SELECT *, unnest([60, 900, 3600]) AS window_seconds FROM usable_landings)
)
GROUP BY ALL
