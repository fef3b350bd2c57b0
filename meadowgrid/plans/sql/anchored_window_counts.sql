SELECT origin + (ts - origin) // 3 * 3 AS window_start,
       origin + (ts - origin) // 3 * 3 + 3 AS window_end,
       square_id,
       count(*) AS landing_count
FROM (SELECT *, first(ts) OVER (ORDER BY landing_id) AS origin FROM usable_landings)
WHERE ts >= origin
GROUP BY ALL
