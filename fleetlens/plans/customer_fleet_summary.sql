SELECT c.customer_id, c.company_name, c.industry,
    (SELECT count(*) FROM units u WHERE u.customer_id = c.customer_id) AS units,
    (SELECT count(*) FROM units u WHERE u.customer_id = c.customer_id AND u.status = 'Deployed') AS deployed_units,
    (SELECT count(*) FROM warranties w JOIN units u ON w.unit_id = u.unit_id
        WHERE u.customer_id = c.customer_id AND w.end_date >= DATE '2025-06-30') AS active_warranties,
    CAST(coalesce((SELECT sum(quoted_price) FROM proposals p
        WHERE p.customer_id = c.customer_id AND p.status = 'Won'), 0) AS DECIMAL(22,2)) AS won_value,
    CAST(coalesce((SELECT sum(quoted_price) FROM proposals p
        WHERE p.customer_id = c.customer_id AND p.status IN ('Negotiating', 'Sent', 'Draft')), 0) AS DECIMAL(22,2)) AS open_value,
    CAST(coalesce((SELECT sum(o.total_cost) FROM consumable_orders o JOIN units u ON o.unit_id = u.unit_id
        WHERE u.customer_id = c.customer_id), 0) AS DECIMAL(22,2)) AS consumable_spend
FROM customers c
