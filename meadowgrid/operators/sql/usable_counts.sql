SELECT msg_partition,
       msg_offset,
       logged_at,
       try_cast(msg_key AS INTEGER) AS square_id,
       try_cast(msg_value AS BIGINT) AS landing_count
FROM count_messages
WHERE regexp_full_match(msg_key, '[0-9]{1,2}') AND regexp_full_match(msg_value, '[0-9]{1,10}')
