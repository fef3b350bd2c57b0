SELECT bee_id, array_to_string(list_sort(list(DISTINCT square_id)), ',') AS squares
FROM usable_landings
GROUP BY bee_id
