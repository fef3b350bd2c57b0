WITH windows AS (
    SELECT DISTINCT ts // 900 * 900 AS window_start FROM usable_landings
), rests AS (
    SELECT square_id, ts, lead(ts) OVER (PARTITION BY bee_id ORDER BY ts, landing_id) AS next_ts FROM usable_landings
)
SELECT window_start, square_id, count(*) AS bee_count
FROM windows JOIN rests ON ts < window_start + 900 AND (next_ts IS NULL OR next_ts >= window_start + 900)
GROUP BY ALL
