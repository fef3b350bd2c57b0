WITH checked AS (
    SELECT *, (grid_width > 0 AND grid_height > 0 AND window_seconds > 0 AND square_limit >= 0) IS TRUE AS is_valid
    FROM run_settings
), used AS (
    SELECT setting_id, square_limit, bee_id, ts // window_seconds AS period, x + y * grid_width::BIGINT AS square
    FROM checked JOIN landings ON x >= 0 AND x < grid_width AND y >= 0 AND y < grid_height
    WHERE is_valid AND bee_id <> '' AND ts BETWEEN 0 AND 9999999999
), measures AS (
    SELECT setting_id,
           count(*) AS landings,
           count(DISTINCT period) AS periods,
           max(in_cell) AS peak,
           first(square ORDER BY on_square DESC, square) AS top_square_id,
           count(DISTINCT bee_id) FILTER (WHERE squares > square_limit) AS bees
    FROM (
        SELECT *,
               count(*) OVER (PARTITION BY setting_id, square, period) AS in_cell,
               count(*) OVER (PARTITION BY setting_id, square) AS on_square,
               count(DISTINCT square) OVER (PARTITION BY setting_id, bee_id) AS squares
        FROM used
    )
    GROUP BY setting_id
)
SELECT setting_id,
       is_valid,
       if(is_valid, coalesce(landings, 0), NULL) AS landing_count,
       if(is_valid, coalesce(periods, 0), NULL) AS window_count,
       if(is_valid, coalesce(peak, 0), NULL) AS peak_count,
       top_square_id,
       if(is_valid, coalesce(bees, 0), NULL) AS traveller_count
FROM checked LEFT JOIN measures USING (setting_id)
