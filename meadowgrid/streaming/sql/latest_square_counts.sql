SELECT square_id, landing_count, logged_at
FROM usable_counts
QUALIFY row_number() OVER (PARTITION BY square_id ORDER BY logged_at DESC, msg_partition DESC, msg_offset DESC) = 1
