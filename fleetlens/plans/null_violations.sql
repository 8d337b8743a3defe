SELECT 'customers' AS table_name, 'customer_id' AS column_name, customer_id AS row_id FROM customers WHERE customer_id IS NULL
UNION ALL
SELECT 'customers' AS table_name, 'company_name' AS column_name, customer_id AS row_id FROM customers WHERE company_name IS NULL
UNION ALL
SELECT 'units' AS table_name, 'unit_id' AS column_name, unit_id AS row_id FROM units WHERE unit_id IS NULL
UNION ALL
SELECT 'units' AS table_name, 'serial_number' AS column_name, unit_id AS row_id FROM units WHERE serial_number IS NULL
UNION ALL
SELECT 'warranties' AS table_name, 'warranty_id' AS column_name, warranty_id AS row_id FROM warranties WHERE warranty_id IS NULL
UNION ALL
SELECT 'warranties' AS table_name, 'start_date' AS column_name, warranty_id AS row_id FROM warranties WHERE start_date IS NULL
UNION ALL
SELECT 'warranties' AS table_name, 'end_date' AS column_name, warranty_id AS row_id FROM warranties WHERE end_date IS NULL
UNION ALL
SELECT 'consumables' AS table_name, 'consumable_id' AS column_name, consumable_id AS row_id FROM consumables WHERE consumable_id IS NULL
UNION ALL
SELECT 'consumables' AS table_name, 'item_name' AS column_name, consumable_id AS row_id FROM consumables WHERE item_name IS NULL
UNION ALL
SELECT 'consumable_orders' AS table_name, 'order_id' AS column_name, order_id AS row_id FROM consumable_orders WHERE order_id IS NULL
UNION ALL
SELECT 'proposals' AS table_name, 'proposal_id' AS column_name, proposal_id AS row_id FROM proposals WHERE proposal_id IS NULL
