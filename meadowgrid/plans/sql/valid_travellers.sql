SELECT msg_partition, msg_offset, logged_at, bee_id, square_count FROM valid_alerts
