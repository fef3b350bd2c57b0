SELECT msg_key AS bee_id,
       list_sort(list_distinct(
           [try_cast(piece AS INTEGER) FOR piece IN string_split(msg_value, ',')
            IF regexp_full_match(piece, '[0-9]{1,2}')]
       )) AS squares
FROM (
    SELECT *
    FROM visit_changelog
    QUALIFY row_number() OVER (PARTITION BY msg_key ORDER BY logged_at DESC, msg_partition DESC, msg_offset DESC) = 1
)
WHERE msg_key <> '' AND msg_value IS NOT NULL
