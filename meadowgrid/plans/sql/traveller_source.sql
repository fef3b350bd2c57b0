SELECT msg_partition, msg_offset, bee_id, square_count, status FROM checked_alerts
