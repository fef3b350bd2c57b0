SELECT bee_id, landing_id, ts, square_id, max(ts) OVER () - ts > 900 AS is_silent
FROM usable_landings
QUALIFY row_number() OVER (PARTITION BY bee_id ORDER BY ts DESC, landing_id DESC) = 1
