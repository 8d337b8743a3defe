SELECT 'customers' AS table_name, 'customer_id' AS column_name, CAST(customer_id AS VARCHAR) AS key_value, count(*) AS count FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL
SELECT 'units' AS table_name, 'unit_id' AS column_name, CAST(unit_id AS VARCHAR) AS key_value, count(*) AS count FROM units WHERE unit_id IS NOT NULL GROUP BY unit_id HAVING count(*) > 1
UNION ALL
SELECT 'units' AS table_name, 'serial_number' AS column_name, CAST(serial_number AS VARCHAR) AS key_value, count(*) AS count FROM units WHERE serial_number IS NOT NULL GROUP BY serial_number HAVING count(*) > 1
UNION ALL
SELECT 'warranties' AS table_name, 'warranty_id' AS column_name, CAST(warranty_id AS VARCHAR) AS key_value, count(*) AS count FROM warranties WHERE warranty_id IS NOT NULL GROUP BY warranty_id HAVING count(*) > 1
UNION ALL
SELECT 'consumables' AS table_name, 'consumable_id' AS column_name, CAST(consumable_id AS VARCHAR) AS key_value, count(*) AS count FROM consumables WHERE consumable_id IS NOT NULL GROUP BY consumable_id HAVING count(*) > 1
UNION ALL
SELECT 'consumable_orders' AS table_name, 'order_id' AS column_name, CAST(order_id AS VARCHAR) AS key_value, count(*) AS count FROM consumable_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'proposals' AS table_name, 'proposal_id' AS column_name, CAST(proposal_id AS VARCHAR) AS key_value, count(*) AS count FROM proposals WHERE proposal_id IS NOT NULL GROUP BY proposal_id HAVING count(*) > 1
