WITH numbered AS (
    SELECT *,
           count(*) FILTER (WHERE from_square IS DISTINCT FROM square_id) OVER (PARTITION BY bee_id ORDER BY step_no)
               AS stay_no
    FROM track_steps
)
SELECT bee_id,
       stay_no,
       square_id,
       min(ts) AS first_ts,
       max(ts) AS last_ts,
       count(*) AS landing_count,
       lead(min(ts)) OVER (PARTITION BY bee_id ORDER BY stay_no) AS next_ts
FROM numbered
GROUP BY 1, 2, 3
