SELECT row_number() OVER (ORDER BY msg_partition, msg_offset) AS id, bee_id, square_count FROM valid_alerts
