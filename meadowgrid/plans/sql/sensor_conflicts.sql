SELECT bee_id,
       count(DISTINCT ts) FILTER (WHERE is_conflict) AS conflict_count,
       min(ts) FILTER (WHERE is_conflict) AS first_ts,
       count(DISTINCT square_id) AS square_count,
       count(DISTINCT square_id) FILTER (WHERE NOT is_conflict) AS clean_square_count
FROM (SELECT *, count(DISTINCT square_id) OVER (PARTITION BY bee_id, ts) > 1 AS is_conflict FROM usable_landings)
GROUP BY bee_id
HAVING conflict_count > 0
