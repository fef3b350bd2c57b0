WITH detected AS (
    SELECT bee_id FROM valid_messages GROUP BY bee_id HAVING count(DISTINCT square_id) > 2
), announced AS (
    SELECT msg_key AS bee_id FROM traveller_messages WHERE msg_key <> '' AND octet_length(msg_value) = 8
), saved AS (
    SELECT bee_id FROM saved_travellers
), flagged AS (
    SELECT bee_id,
           bee_id IN (FROM detected) AS is_detected,
           bee_id IN (FROM announced) AS is_announced,
           bee_id IN (FROM saved) AS is_saved
    FROM (FROM detected UNION FROM announced UNION FROM saved)
)
SELECT *,
       CASE WHEN NOT is_detected THEN 'no_evidence'
            WHEN NOT is_announced THEN 'not_announced'
            WHEN NOT is_saved THEN 'not_saved'
            ELSE 'ok'
       END AS status
FROM flagged
