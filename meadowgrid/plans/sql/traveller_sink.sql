SELECT bee_id AS msg_key, printf('%016X', count(DISTINCT square_id)) AS msg_value_hex
FROM usable_landings
GROUP BY bee_id
HAVING count(DISTINCT square_id) > 2
