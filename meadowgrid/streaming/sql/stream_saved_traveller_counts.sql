SELECT ts // 900 * 900 AS window_start, square_id, count(*) AS landing_count
FROM valid_messages
WHERE bee_id IN (SELECT bee_id FROM saved_travellers)
GROUP BY ALL
