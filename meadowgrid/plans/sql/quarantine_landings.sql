SELECT msg_partition, msg_offset, reason, msg_value FROM checked_messages WHERE reason IS NOT NULL
