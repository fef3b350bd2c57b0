SELECT bee_id,
       count(*) AS alert_count,
       min(logged_at) AS first_at,
       max(logged_at) AS last_at,
       min(square_count) AS min_count,
       max(square_count) AS max_count
FROM valid_alerts
GROUP BY bee_id
HAVING count(*) >= 2
