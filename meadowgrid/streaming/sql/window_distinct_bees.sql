SELECT ts // 3 * 3 AS window_start, square_id, count(DISTINCT bee_id) AS bee_count FROM usable_landings GROUP BY ALL
