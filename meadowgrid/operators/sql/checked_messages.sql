WITH split AS (
    SELECT DISTINCT msg_partition, msg_offset, msg_value, string_split(msg_value, ',') AS fields
    FROM landing_messages
), typed AS (
    SELECT *,
           fields[1] AS bee_id,
           try_cast(fields[2] AS BIGINT) AS ts,
           try_cast(fields[3] AS INTEGER) AS x,
           try_cast(fields[4] AS INTEGER) AS y
    FROM split
)
SELECT * EXCLUDE (fields),
       CASE WHEN x BETWEEN 0 AND 9 AND y BETWEEN 0 AND 9 THEN x + 10 * y END AS square_id,
       CASE WHEN msg_value IS NULL THEN 'null_value'
            WHEN len(fields) <> 4 THEN 'field_count'
            WHEN bee_id = '' THEN 'empty_id'
            WHEN NOT (regexp_full_match(fields[2], '[+-]?[0-9]+')
                      AND regexp_full_match(fields[3], '[+-]?[0-9]+')
                      AND regexp_full_match(fields[4], '[+-]?[0-9]+')) THEN 'not_integer'
            WHEN (ts BETWEEN 0 AND 9999999999) IS NOT TRUE THEN 'bad_time'
            WHEN (x BETWEEN 0 AND 9 AND y BETWEEN 0 AND 9) IS NOT TRUE THEN 'off_grid'
       END AS reason
FROM typed
