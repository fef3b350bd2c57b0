SELECT 0::BIGINT AS msg_partition,
       landing_id AS msg_offset,
       received_at AS logged_at,
       NULL::VARCHAR AS msg_key,
       concat_ws(',', bee_id, ts, x, y) AS msg_value
FROM usable_landings
WHERE NOT regexp_matches(bee_id, '[,\r\n]')
