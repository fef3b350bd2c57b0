SELECT bee_id AS msg_key, '0000000000000003' AS msg_value_hex
FROM valid_messages
GROUP BY bee_id
HAVING count(DISTINCT square_id) > 2
