WITH kept AS (
    SELECT ts // 3 * 3 AS window_start, square_id
    FROM valid_messages
    QUALIFY ts // 3 = max(ts // 3) OVER (PARTITION BY msg_partition ORDER BY msg_offset)
), cells AS (
    SELECT window_start, unnest(range(100)) AS square_id FROM (SELECT DISTINCT window_start FROM kept)
)
SELECT window_start, cells.square_id::VARCHAR AS msg_key, count(kept.square_id)::VARCHAR AS msg_value
FROM cells LEFT JOIN kept USING (window_start, square_id)
GROUP BY 1, 2
