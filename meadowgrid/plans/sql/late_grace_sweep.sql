WITH graces AS (
    SELECT unnest([0, 3, 10, 30, 60, 300, 900]) AS grace_seconds
), clocked AS (
    SELECT ts // 3 * 3 AS window_start,
           max(ts) OVER (ORDER BY landing_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
    FROM usable_landings
)
SELECT grace_seconds,
       (SELECT count(*) FROM clocked) - count(window_start) AS kept_count,
       count(window_start) AS lost_count,
       count(DISTINCT window_start) AS damaged_windows
FROM graces LEFT JOIN clocked ON clock >= window_start + 3 + grace_seconds
GROUP BY grace_seconds
