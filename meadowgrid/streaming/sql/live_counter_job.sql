WITH windowed AS (
    SELECT *, ts - ((ts - first(ts) OVER (ORDER BY logged_at, msg_partition, msg_offset)) % 3 + 3) % 3 AS window_start
    FROM valid_messages
    JOIN (SELECT DISTINCT msg_partition, msg_offset, logged_at FROM landing_messages) USING (msg_partition, msg_offset)
), kept AS (
    SELECT window_start, square_id
    FROM windowed
    QUALIFY window_start = max(window_start) OVER (ORDER BY logged_at, msg_partition, msg_offset)
), cells AS (
    SELECT window_start, unnest(range(100)) AS square_id FROM (SELECT DISTINCT window_start FROM kept)
), grids AS (
    SELECT window_start, cells.square_id::VARCHAR AS msg_key, count(kept.square_id)::VARCHAR AS msg_value
    FROM cells LEFT JOIN kept USING (window_start, square_id)
    GROUP BY 1, 2
)
SELECT unnest(if(window_start < (SELECT max(window_start) FROM kept), ['closing'], ['snapshot', 'shutdown'])) AS kind, *
FROM grids
