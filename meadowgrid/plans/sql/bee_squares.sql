SELECT bee_id, square_id, count(*) AS landing_count, min(ts) AS first_ts, max(ts) AS last_ts
FROM usable_landings
GROUP BY ALL
