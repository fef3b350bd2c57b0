SELECT from_square,
       square_id AS to_square,
       count(*) AS flight_count,
       count(DISTINCT bee_id) AS bee_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_square) AS flight_share,
       avg(ts - from_ts) AS mean_seconds
FROM track_steps
WHERE from_square <> square_id
GROUP BY 1, 2
