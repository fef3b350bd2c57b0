SELECT bee_id, ts, x, y, min(landing_id) AS landing_id FROM usable_landings GROUP BY ALL
