SELECT bee_id, coalesce(array_to_string(squares, ','), '') AS squares, len(squares) AS square_count
FROM logged_squares
