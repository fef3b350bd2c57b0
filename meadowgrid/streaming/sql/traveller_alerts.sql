SELECT bee_id, landing_id, ts, square_id, row_number() OVER (PARTITION BY bee_id ORDER BY landing_id) AS square_count
FROM (SELECT * FROM usable_landings QUALIFY landing_id = min(landing_id) OVER (PARTITION BY bee_id, square_id))
QUALIFY square_count = 3
