SELECT *, x + 10 * y AS square_id
FROM landings
WHERE bee_id <> '' AND ts BETWEEN 0 AND 9999999999 AND x BETWEEN 0 AND 9 AND y BETWEEN 0 AND 9
