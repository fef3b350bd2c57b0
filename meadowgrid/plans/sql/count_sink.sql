WITH counts AS (
    SELECT ts // 3 * 3 AS window_start, square_id, count(*) AS landing_count FROM usable_landings GROUP BY ALL
), cells AS (
    SELECT window_start, unnest(range(100)) AS square_id FROM (SELECT DISTINCT window_start FROM counts)
)
SELECT window_start, square_id::VARCHAR AS msg_key, coalesce(landing_count, 0)::VARCHAR AS msg_value
FROM cells LEFT JOIN counts USING (window_start, square_id)
