SELECT msg_partition,
       msg_offset,
       alert.bee_id,
       count(ts) AS landing_count,
       count(DISTINCT square_id) AS squares_after
FROM valid_alerts alert
LEFT JOIN usable_landings landing
    ON landing.bee_id = alert.bee_id AND ts - floor(epoch(logged_at))::BIGINT BETWEEN 1 AND 60
GROUP BY ALL
