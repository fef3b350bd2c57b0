SELECT landing_id, square_id, ts, ts // 3 * 3 AS window_start FROM usable_landings
