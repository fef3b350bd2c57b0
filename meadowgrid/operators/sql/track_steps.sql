SELECT *,
       row_number() OVER track AS step_no,
       lag(square_id) OVER track AS from_square,
       lag(ts) OVER track AS from_ts,
       sqrt(pow(x - lag(x) OVER track, 2) + pow(y - lag(y) OVER track, 2)) AS distance
FROM usable_landings
WINDOW track AS (PARTITION BY bee_id ORDER BY ts, landing_id)
