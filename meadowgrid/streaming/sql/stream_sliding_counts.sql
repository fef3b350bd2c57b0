SELECT window_start, window_start + 900 AS window_end, square_id, count(*) AS landing_count
FROM (SELECT ts // 300 * 300 - unnest([0, 300, 600]) AS window_start, square_id FROM usable_landings)
GROUP BY ALL
