SELECT ts // 3 * 3 AS window_start,
       square_id,
       count(*) AS landing_count,
       count(*) FILTER (WHERE is_added) AS added_count
FROM (
    SELECT ts, square_id, false AS is_added FROM usable_landings
    UNION ALL
    SELECT ts, square_id, true FROM valid_messages
)
GROUP BY ALL
