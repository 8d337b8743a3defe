SELECT consumable_id, CAST(date_trunc('month', order_date) AS DATE) AS month, count(*) AS orders,
    sum(quantity) AS total_qty, CAST(sum(total_cost) AS DECIMAL(22,2)) AS total_cost
FROM consumable_orders
WHERE consumable_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY consumable_id, month
