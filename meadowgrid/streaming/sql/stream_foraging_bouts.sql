SELECT bee_id,
       min(ts) AS first_ts,
       max(ts) AS last_ts,
       count(*) AS landing_count,
       count(DISTINCT square_id) AS square_count
FROM (
    SELECT *, count(*) FILTER (WHERE ts - from_ts > 300) OVER (PARTITION BY bee_id ORDER BY step_no) AS bout
    FROM track_steps
)
GROUP BY bee_id, bout
