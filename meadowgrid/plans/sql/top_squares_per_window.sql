SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY bee_count DESC, landing_count DESC, square_id)::INTEGER
           AS place,
       square_id,
       bee_count,
       landing_count
FROM (
    SELECT ts // 900 * 900 AS window_start, square_id, count(DISTINCT bee_id) AS bee_count, count(*) AS landing_count
    FROM usable_landings
    GROUP BY ALL
)
QUALIFY place <= 5
