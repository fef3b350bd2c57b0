-- The new ids are those given when the whole topic is one batch.
SELECT id, bee_id, square_count, false AS is_new FROM saved_travellers
UNION ALL
SELECT (SELECT greatest(max(id), 0) FROM saved_travellers) + row_number() OVER (ORDER BY msg_partition, msg_offset),
       bee_id,
       square_count,
       true
FROM valid_alerts
