SELECT ts // 3 * 3 AS window_start, square_id, count(*) AS landing_count
FROM (SELECT * FROM usable_landings QUALIFY ts // 3 = max(ts // 3) OVER (ORDER BY landing_id))
WHERE ts // 3 < (SELECT max(ts) // 3 FROM usable_landings)
GROUP BY ALL
