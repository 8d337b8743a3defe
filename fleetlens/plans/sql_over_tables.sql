SELECT u.model_version, count(DISTINCT o.unit_id) AS ordering_units, sum(o.quantity) AS total_qty, sum(o.total_cost) AS total_spend
FROM units u JOIN consumable_orders o ON o.unit_id = u.unit_id
GROUP BY u.model_version
