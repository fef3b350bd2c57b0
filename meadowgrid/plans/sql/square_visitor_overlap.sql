WITH visits AS (
    SELECT *, count(*) OVER (PARTITION BY square_id) AS visitors
    FROM (SELECT DISTINCT bee_id, square_id FROM usable_landings)
)
SELECT a.square_id AS square_a,
       b.square_id AS square_b,
       count(*) AS shared_bees,
       count(*) / (a.visitors + b.visitors - count(*)) AS overlap
FROM visits a JOIN visits b ON a.bee_id = b.bee_id AND a.square_id < b.square_id
GROUP BY a.square_id, b.square_id, a.visitors, b.visitors
