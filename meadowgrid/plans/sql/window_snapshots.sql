WITH arrivals AS (
    SELECT floor(epoch(received_at))::BIGINT AS arrival, ts // 3 * 3 AS window_start, square_id FROM usable_landings
), snapshots AS (
    SELECT DISTINCT arrival AS snapshot_second, max(window_start) OVER (ORDER BY arrival) AS window_start FROM arrivals
)
SELECT snapshot_second, square_id, window_start, count(*) AS landing_count
FROM snapshots JOIN arrivals USING (window_start)
WHERE arrival <= snapshot_second
GROUP BY ALL
