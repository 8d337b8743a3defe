SELECT c.industry, count(*) AS orders, sum(o.quantity) AS total_qty,
    CAST(sum(o.total_cost) AS DECIMAL(22,2)) AS total_spend
FROM consumable_orders o
LEFT JOIN units u ON o.unit_id = u.unit_id
LEFT JOIN customers c ON u.customer_id = c.customer_id
GROUP BY c.industry
