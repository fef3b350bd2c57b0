SELECT bee_id, count(DISTINCT square_id) AS square_count
FROM usable_landings
GROUP BY bee_id
HAVING square_count > 2
