WITH RECURSIVE visits AS (
    SELECT DISTINCT bee_id, ts // 3 * 3 AS window_start, square_id FROM usable_landings
), chains AS (
    SELECT bee_id, 0 AS handovers, min(window_start) AS got_at FROM visits WHERE square_id = 0 GROUP BY bee_id
    UNION ALL
    SELECT taker.bee_id, handovers + 1, min(taker.window_start)
    FROM chains
    JOIN visits giver ON giver.bee_id = chains.bee_id AND giver.window_start > got_at
    JOIN visits taker ON taker.window_start = giver.window_start AND taker.square_id = giver.square_id
    WHERE taker.bee_id <> giver.bee_id AND handovers < 4
    GROUP BY 1, 2
)
SELECT bee_id, min(handovers) AS handovers, min(got_at) AS first_window_start FROM chains GROUP BY bee_id
