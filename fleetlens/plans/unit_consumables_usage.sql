SELECT unit_id, count(*) AS orders, sum(quantity) AS total_qty,
    CAST(sum(total_cost) AS DECIMAL(22,2)) AS total_cost, min(order_date) AS first_order_date,
    max(order_date) AS last_order_date
FROM consumable_orders WHERE unit_id IS NOT NULL GROUP BY unit_id
