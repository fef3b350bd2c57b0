WITH stops AS (
    SELECT bee_id,
           list(square_id) OVER (PARTITION BY bee_id ORDER BY step_no ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS ahead
    FROM track_steps
    WHERE from_square IS DISTINCT FROM square_id
)
SELECT array_to_string(ahead[:stop_count], ',') AS route,
       stop_count,
       count(DISTINCT bee_id) AS bee_count,
       count(*) AS times_flown
FROM (SELECT *, unnest([3, 4, 5]) AS stop_count FROM stops)
WHERE len(ahead) >= stop_count
GROUP BY 1, 2
HAVING bee_count >= 3 AND 100 * bee_count >= (SELECT count(DISTINCT bee_id) FROM usable_landings)
