WITH waiting AS (
    SELECT o.*, greatest(coalesce(stock_qty, 0), 0) AS stock,
        sum(quantity) OVER (PARTITION BY consumable_id ORDER BY order_date NULLS LAST, order_id) - quantity AS ahead
    FROM consumable_orders o JOIN consumables USING (consumable_id)
    WHERE shipped_date IS NULL AND quantity > 0
),
served AS (SELECT *, least(quantity, greatest(stock - ahead, 0)) AS allocated FROM waiting)
SELECT order_id, consumable_id, unit_id, order_date, quantity, allocated, quantity - allocated AS shortage,
    CASE WHEN allocated = quantity THEN 'full' WHEN allocated = 0 THEN 'none' ELSE 'part' END AS outcome
FROM served
