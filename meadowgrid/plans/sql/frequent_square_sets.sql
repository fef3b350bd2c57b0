WITH RECURSIVE visits AS (
    SELECT DISTINCT bee_id, square_id FROM usable_landings
), needed AS (
    SELECT greatest(5, ceil(count(DISTINCT bee_id) / 50)) AS bees FROM visits
), supported AS (
    SELECT bee_id, [square_id] AS members FROM visits
    UNION ALL
    SELECT bee_id, list_append(supported.members, square_id)
    FROM supported JOIN visits USING (bee_id)
    WHERE len(supported.members) < 4 AND square_id > supported.members[-1]
    QUALIFY count(*) OVER (PARTITION BY supported.members, square_id) >= (SELECT bees FROM needed)
)
SELECT array_to_string(members, ',') AS squares, len(members)::INTEGER AS set_size, count(*) AS bee_count
FROM supported
WHERE len(members) >= 2
GROUP BY members
