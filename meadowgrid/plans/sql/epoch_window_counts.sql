SELECT ts // 3 * 3 AS window_start, ts // 3 * 3 + 3 AS window_end, square_id, count(*) AS landing_count
FROM usable_landings
GROUP BY ALL
