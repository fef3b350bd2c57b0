WITH totals AS (
    SELECT square_id, count(*) AS landings, count(DISTINCT bee_id) AS bees FROM usable_landings GROUP BY square_id
), peaks AS (
    SELECT square_id, ts // 3 * 3 AS peak_window_start, count(*) AS peak
    FROM usable_landings
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY square_id ORDER BY peak DESC, peak_window_start) = 1
), squares AS (
    SELECT square_id::INTEGER AS square_id,
           (square_id % 10)::INTEGER AS x,
           (square_id // 10)::INTEGER AS y,
           coalesce(landings, 0) AS landing_count,
           coalesce(bees, 0) AS bee_count,
           coalesce(peak, 0) AS peak_count,
           peak_window_start
    FROM range(100) grid(square_id) LEFT JOIN totals USING (square_id) LEFT JOIN peaks USING (square_id)
)
SELECT *,
       (SELECT avg(landing_count) FROM squares near WHERE abs(near.x - own.x) <= 1 AND abs(near.y - own.y) <= 1)
           AS nearby_mean
FROM squares own
