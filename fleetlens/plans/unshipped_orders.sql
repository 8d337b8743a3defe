SELECT order_id, unit_id, consumable_id, quantity, order_date,
    CAST(DATE '2025-06-30' - order_date AS INTEGER) AS days_waiting
FROM consumable_orders
WHERE shipped_date IS NULL AND order_date <= DATE '2025-06-30' - INTERVAL 14 DAY
ORDER BY days_waiting DESC, order_id
