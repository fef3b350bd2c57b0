WITH saved AS (
    SELECT bee_id, max(square_count) AS old_count FROM saved_travellers GROUP BY bee_id
), fresh AS (
    SELECT bee_id, count(DISTINCT square_id) AS fresh_count
    FROM usable_landings
    WHERE length(bee_id) <= 255
    GROUP BY bee_id
    HAVING fresh_count > 2
)
SELECT bee_id,
       old_count,
       greatest(old_count, fresh_count) AS square_count,
       CASE WHEN saved.bee_id IS NULL THEN 'inserted'
            WHEN square_count IS DISTINCT FROM old_count THEN 'updated'
            ELSE 'unchanged'
       END AS outcome
FROM saved FULL JOIN fresh USING (bee_id)
