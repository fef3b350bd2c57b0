SELECT DATE '1970-01-01' + (ts // 86400)::INTEGER AS landing_date,
       (ts % 86400 // 3600)::INTEGER AS landing_hour,
       count(*) AS landing_count,
       count(DISTINCT bee_id) AS bee_count,
       min(ts) AS first_ts,
       max(ts) AS last_ts
FROM valid_messages
GROUP BY ALL
