SELECT bee_id, min(ts) AS first_ts, max(reach) AS peak_squares, first(ts ORDER BY reach DESC, ts) AS peak_ts
FROM (
    SELECT bee_id,
           ts,
           count(DISTINCT square_id) OVER (PARTITION BY bee_id ORDER BY ts RANGE 59 PRECEDING) AS reach
    FROM usable_landings
)
WHERE reach > 2
GROUP BY bee_id
