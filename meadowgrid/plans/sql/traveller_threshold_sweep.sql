WITH bees AS (SELECT count(DISTINCT square_id) AS squares FROM usable_landings GROUP BY bee_id)
SELECT square_limit::INTEGER AS square_limit,
       count(squares) AS traveller_count,
       count(squares) / (SELECT nullif(count(*), 0) FROM bees) AS traveller_share
FROM range(100) limits(square_limit) LEFT JOIN bees ON squares > square_limit
GROUP BY 1
