WITH demand AS (
    SELECT consumable_id, sum(quantity) AS qty
    FROM consumable_orders
    WHERE consumable_id IS NOT NULL AND order_date >= DATE '2025-06-30' - INTERVAL 365 DAY AND order_date < DATE '2025-06-30'
    GROUP BY consumable_id
),
rated AS (
    SELECT c.consumable_id, c.item_name, c.stock_qty, c.reorder_level,
        CAST(coalesce(d.qty, 0) AS DOUBLE) / (365.0 / 30.4375) AS monthly_demand
    FROM consumables c LEFT JOIN demand d ON d.consumable_id = c.consumable_id
)
SELECT consumable_id, item_name, stock_qty, reorder_level, monthly_demand,
    CASE WHEN monthly_demand > 0 THEN CAST(stock_qty AS DOUBLE) / monthly_demand END AS months_of_stock,
    coalesce(stock_qty < reorder_level, false)
        OR coalesce(CASE WHEN monthly_demand > 0 THEN CAST(stock_qty AS DOUBLE) / monthly_demand END < 1.0, false) AS reorder_now
FROM rated
