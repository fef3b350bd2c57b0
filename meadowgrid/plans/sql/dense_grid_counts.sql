WITH counts AS (
    SELECT ts // 3 * 3 AS window_start, square_id, count(*) AS landing_count FROM usable_landings GROUP BY ALL
), windows AS (
    SELECT unnest(generate_series(min(window_start), max(window_start), 3)) AS window_start
    FROM counts
    GROUP BY window_start // 86400
), cells AS (
    SELECT window_start, unnest(range(100))::INTEGER AS square_id FROM windows
)
SELECT window_start, square_id, coalesce(landing_count, 0) AS landing_count
FROM cells LEFT JOIN counts USING (window_start, square_id)
