WITH flights AS (
    SELECT DISTINCT bee_id, from_square, square_id, from_ts // 3 AS from_window, ts // 3 AS to_window
    FROM track_steps
    WHERE from_square <> square_id
)
SELECT a.bee_id AS bee_a, b.bee_id AS bee_b, count(*) AS shared_flights
FROM flights a JOIN flights b USING (from_square, square_id, from_window, to_window)
WHERE a.bee_id < b.bee_id
GROUP BY 1, 2
HAVING count(*) >= 3
