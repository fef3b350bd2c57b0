WITH windows AS (SELECT DISTINCT ts // 900 * 900 AS window_start FROM usable_landings)
SELECT window_start,
       (SELECT count(*) FROM qualifying_times WHERE first_ts // 900 * 900 = window_start) AS new_bees,
       (SELECT count(*) FROM qualifying_times WHERE qualified_ts // 900 * 900 = window_start) AS new_travellers,
       (SELECT count(*) FROM qualifying_times WHERE qualified_ts < window_start + 900) AS total_travellers,
       (SELECT avg(qualified_ts - first_ts) FROM qualifying_times WHERE qualified_ts // 900 * 900 = window_start)
           AS mean_seconds
FROM windows
