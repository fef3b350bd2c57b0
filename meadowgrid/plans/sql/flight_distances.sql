SELECT bee_id,
       count(*) FILTER (WHERE from_square <> square_id) AS flight_count,
       coalesce(sum(distance), 0) AS total_distance,
       coalesce(max(distance), 0) AS longest_flight,
       sqrt(pow(arg_max(x, step_no) - arg_min(x, step_no), 2) + pow(arg_max(y, step_no) - arg_min(y, step_no), 2))
           AS net_distance
FROM track_steps
GROUP BY bee_id
