WITH unknown AS (
    SELECT *
    FROM valid_alerts
    WHERE bee_id NOT IN (SELECT bee_id FROM saved_travellers)
    QUALIFY row_number() OVER (PARTITION BY bee_id ORDER BY logged_at, msg_partition, msg_offset) = 1
)
SELECT bee_id, id, square_count, false AS is_new FROM saved_travellers QUALIFY id = min(id) OVER (PARTITION BY bee_id)
UNION ALL
SELECT bee_id,
       (SELECT greatest(max(id), 0) FROM saved_travellers) + row_number() OVER (ORDER BY msg_partition, msg_offset),
       square_count,
       true
FROM unknown
