WITH minutes AS (
    SELECT ts // 60 * 60 AS window_start, square_id, count(*) AS landing_count FROM usable_landings GROUP BY ALL
), compared AS (
    SELECT *,
           (SELECT count(*)
            FROM usable_landings earlier
            WHERE earlier.square_id = minutes.square_id AND ts BETWEEN window_start - 900 AND window_start - 1)
               AS baseline_count
    FROM minutes
    WHERE landing_count >= 5 AND window_start >= (SELECT min(window_start) + 900 FROM minutes)
)
SELECT * FROM compared WHERE 15 * landing_count > 4 * baseline_count
