SELECT msg_partition, msg_offset, bee_id, ts, to_timestamp(ts) AS landed_at, x, y, square_id FROM valid_messages
