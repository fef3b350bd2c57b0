WITH counts AS (
    SELECT *
    FROM usable_counts
    QUALIFY row_number() OVER (PARTITION BY logged_at, square_id ORDER BY msg_partition DESC, msg_offset DESC) = 1
), cells AS (
    SELECT logged_at, unnest(range(100)) AS square_id FROM (SELECT DISTINCT logged_at FROM counts)
)
SELECT logged_at,
       count(counts.landing_count) AS square_count,
       count(counts.landing_count) = 100 AS is_complete,
       sum(counts.landing_count)::BIGINT AS landing_count,
       string_agg(coalesce(counts.landing_count::VARCHAR, ''), ',' ORDER BY square_id) AS grid
FROM cells LEFT JOIN counts USING (logged_at, square_id)
GROUP BY logged_at
