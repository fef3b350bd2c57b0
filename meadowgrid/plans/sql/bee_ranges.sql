SELECT bee_id,
       count(*) AS landing_count,
       first(square_id ORDER BY visits DESC, square_id) AS home_square_id,
       avg(x) AS centre_x,
       avg(y) AS centre_y,
       sqrt(var_pop(x) + var_pop(y)) AS radius,
       (max(x) - min(x) + 1) * (max(y) - min(y) + 1) AS box_area
FROM (SELECT *, count(*) OVER (PARTITION BY bee_id, square_id) AS visits FROM usable_landings)
GROUP BY bee_id
