SELECT bee_id, min(ts) AS first_ts, list(ts ORDER BY ts)[3] AS qualified_ts
FROM (SELECT bee_id, min(ts) AS ts FROM usable_landings GROUP BY bee_id, square_id)
GROUP BY bee_id
