WITH RECURSIVE busy AS (
    SELECT ts // 60 AS minute, square_id, ts // 60 * 100 + square_id AS cell, count(*) AS landings
    FROM usable_landings
    GROUP BY 1, 2, 3
    QUALIFY landings >= 3 AND 100 * landings >= 2 * sum(landings) OVER (PARTITION BY minute)
), touching AS (
    SELECT cell, neighbour
    FROM (
        SELECT cell,
               unnest([cell - 100, cell + 100,
                       if(square_id % 10 > 0, cell - 1, NULL), if(square_id % 10 < 9, cell + 1, NULL),
                       if(square_id >= 10, cell - 10, NULL), if(square_id < 90, cell + 10, NULL)]) AS neighbour
        FROM busy
    )
    WHERE neighbour IN (SELECT cell FROM busy)
), reached AS (
    SELECT cell AS origin, cell FROM busy WHERE cell NOT IN (SELECT cell FROM touching WHERE neighbour < cell)
    UNION
    SELECT origin, neighbour FROM reached JOIN touching USING (cell)
)
SELECT region // 100 * 60 AS first_window_start,
       (region % 100)::INTEGER AS first_square_id,
       max(minute) * 60 AS last_window_start,
       count(*) AS cell_count,
       count(DISTINCT square_id) AS square_count,
       sum(landings)::BIGINT AS landing_count
FROM busy JOIN (SELECT cell, min(origin) AS region FROM reached GROUP BY cell) USING (cell)
GROUP BY region
