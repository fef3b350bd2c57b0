WITH RECURSIVE links AS (
    SELECT bee_a AS bee_id, bee_b AS companion FROM companion_pairs
    UNION ALL
    SELECT bee_b, bee_a FROM companion_pairs
), reached AS (
    SELECT bee_id AS origin, bee_id FROM links
    UNION
    SELECT origin, companion FROM reached JOIN links USING (bee_id)
)
SELECT bee_id, min(origin) AS group_id, count(DISTINCT origin) AS group_size FROM reached GROUP BY bee_id
