SELECT bee_id,
       coalesce(len(squares), 0) AS restored_count,
       len(list_distinct(list_concat(coalesce(squares, []), landed))) AS square_count
FROM (SELECT bee_id, list(DISTINCT square_id) AS landed FROM valid_messages GROUP BY bee_id)
LEFT JOIN logged_squares USING (bee_id)
WHERE restored_count <= 2 AND square_count > 2
