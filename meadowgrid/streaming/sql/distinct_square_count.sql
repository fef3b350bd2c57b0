SELECT bee_id, count(DISTINCT square_id) AS square_count FROM valid_messages GROUP BY bee_id
