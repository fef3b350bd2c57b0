WITH published AS (SELECT * FROM usable_landings WHERE NOT regexp_matches(bee_id, '[,\r\n]'))
SELECT 'counts' AS sink, concat(ts // 3 * 3, ':', square_id) AS item, count(*) AS amount
FROM (SELECT * FROM published QUALIFY ts // 3 = max(ts // 3) OVER (ORDER BY landing_id))
GROUP BY ALL
UNION ALL
SELECT 'travellers', bee_id, 3
FROM published
WHERE length(bee_id) <= 255
GROUP BY bee_id
HAVING count(DISTINCT square_id) > 2
