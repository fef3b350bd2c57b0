SELECT bee_a, bee_b, shared_flights FROM companion_pairs
