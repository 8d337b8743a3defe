WITH ordered AS (
    SELECT DISTINCT unit_id, consumable_id FROM consumable_orders WHERE unit_id IS NOT NULL AND consumable_id IS NOT NULL
),
items AS (SELECT consumable_id, count(*) AS units FROM ordered GROUP BY 1),
everyone AS (SELECT count(DISTINCT unit_id) AS n FROM ordered),
pairs AS (
    SELECT a.consumable_id AS item_a, b.consumable_id AS item_b, count(*) AS units_both
    FROM ordered a JOIN ordered b ON a.unit_id = b.unit_id AND a.consumable_id < b.consumable_id
    GROUP BY 1, 2
)
SELECT item_a, item_b, a.units AS units_a, b.units AS units_b, units_both,
    CAST(units_both AS DOUBLE) * n / (CAST(a.units AS DOUBLE) * b.units) AS lift
FROM pairs JOIN items a ON a.consumable_id = item_a JOIN items b ON b.consumable_id = item_b, everyone
WHERE units_both * 100 >= n
