SELECT DISTINCT
       msg_partition,
       msg_offset,
       logged_at,
       msg_key AS bee_id,
       CASE WHEN octet_length(msg_value) = 8 THEN msg_value::BIT::BIGINT END AS square_count,
       CASE WHEN coalesce(msg_key, '') = '' THEN 'no_id'
            WHEN length(msg_key) > 255 THEN 'long_id'
            WHEN msg_value IS NULL THEN 'tombstone'
            WHEN octet_length(msg_value) <> 8 THEN 'bad_length'
            ELSE 'ok'
       END AS status
FROM traveller_messages
