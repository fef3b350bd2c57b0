SELECT id, bee_id, square_count FROM saved_travellers
UNION ALL
SELECT (SELECT greatest(max(id), 0) FROM saved_travellers) + row_number() OVER (ORDER BY msg_partition, msg_offset),
       bee_id,
       square_count
FROM valid_alerts
