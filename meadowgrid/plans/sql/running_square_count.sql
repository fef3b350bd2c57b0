SELECT landing_id,
       bee_id,
       square_id,
       count(DISTINCT square_id) OVER (PARTITION BY bee_id ORDER BY landing_id) AS square_count
FROM usable_landings
