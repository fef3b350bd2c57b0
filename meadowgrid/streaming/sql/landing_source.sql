SELECT DISTINCT msg_partition, msg_offset, logged_at, msg_key, msg_value FROM landing_messages
