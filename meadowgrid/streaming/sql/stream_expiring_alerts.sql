WITH marked AS (
    SELECT *,
           ts - max(ts) OVER (PARTITION BY bee_id ORDER BY landing_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
               AS silence
    FROM usable_landings
), numbered AS (
    SELECT *, count(*) FILTER (WHERE silence > 900) OVER (PARTITION BY bee_id ORDER BY landing_id) AS spell FROM marked
), first_visits AS (
    SELECT * FROM numbered QUALIFY landing_id = min(landing_id) OVER (PARTITION BY bee_id, spell, square_id)
)
SELECT bee_id, first(ts) OVER same_spell AS spell_start, landing_id, ts, square_id
FROM first_visits
WINDOW same_spell AS (PARTITION BY bee_id, spell ORDER BY landing_id)
QUALIFY row_number() OVER same_spell = 3
