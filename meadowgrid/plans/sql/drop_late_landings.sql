SELECT landing_id, bee_id, ts, square_id, ts // 3 * 3 AS window_start
FROM usable_landings
QUALIFY ts // 3 = max(ts // 3) OVER (ORDER BY landing_id)
