SELECT ts // 900 * 900 AS window_start,
       square_id,
       count(*) AS landing_count,
       count(*) FILTER (WHERE ts >= qualified_ts) AS traveller_landings,
       traveller_landings / landing_count AS traveller_share
FROM usable_landings JOIN qualifying_times USING (bee_id)
GROUP BY 1, 2
