WITH cells AS (
    SELECT window_start, unnest(range(100))::INTEGER AS square_id
    FROM (SELECT max(ts) // 3 * 3 AS window_start FROM usable_landings HAVING count(*) > 0)
)
SELECT window_start, cells.square_id, count(ts) AS landing_count
FROM cells LEFT JOIN usable_landings landing ON landing.square_id = cells.square_id AND ts >= window_start
GROUP BY ALL
