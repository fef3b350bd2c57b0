SELECT from_ts, to_ts, to_ts // 3 - from_ts // 3 - 1 AS silent_windows
FROM (SELECT lag(ts) OVER (ORDER BY ts) AS from_ts, ts AS to_ts FROM usable_landings)
WHERE to_ts - from_ts > 6
