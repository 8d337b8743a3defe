SELECT 'customers' AS table_name, 'customer_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE customer_id IS NULL) AS violations FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'company_name' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE company_name IS NULL) AS violations FROM customers
UNION ALL
SELECT 'units' AS table_name, 'unit_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE unit_id IS NULL) AS violations FROM units
UNION ALL
SELECT 'units' AS table_name, 'serial_number' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE serial_number IS NULL) AS violations FROM units
UNION ALL
SELECT 'warranties' AS table_name, 'warranty_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE warranty_id IS NULL) AS violations FROM warranties
UNION ALL
SELECT 'warranties' AS table_name, 'start_date' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE start_date IS NULL) AS violations FROM warranties
UNION ALL
SELECT 'warranties' AS table_name, 'end_date' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE end_date IS NULL) AS violations FROM warranties
UNION ALL
SELECT 'consumables' AS table_name, 'consumable_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE consumable_id IS NULL) AS violations FROM consumables
UNION ALL
SELECT 'consumables' AS table_name, 'item_name' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE item_name IS NULL) AS violations FROM consumables
UNION ALL
SELECT 'consumable_orders' AS table_name, 'order_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE order_id IS NULL) AS violations FROM consumable_orders
UNION ALL
SELECT 'proposals' AS table_name, 'proposal_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE proposal_id IS NULL) AS violations FROM proposals
UNION ALL
SELECT 'customers', 'company_name', 'max_length', count(*) FILTER (WHERE length(company_name) > 120) FROM customers
UNION ALL
SELECT 'customers', 'industry', 'max_length', count(*) FILTER (WHERE length(industry) > 60) FROM customers
UNION ALL
SELECT 'customers', 'country', 'max_length', count(*) FILTER (WHERE length(country) > 60) FROM customers
UNION ALL
SELECT 'customers', 'state', 'max_length', count(*) FILTER (WHERE length(state) > 60) FROM customers
UNION ALL
SELECT 'customers', 'contact_name', 'max_length', count(*) FILTER (WHERE length(contact_name) > 100) FROM customers
UNION ALL
SELECT 'customers', 'contact_email', 'max_length', count(*) FILTER (WHERE length(contact_email) > 120) FROM customers
UNION ALL
SELECT 'units', 'serial_number', 'max_length', count(*) FILTER (WHERE length(serial_number) > 50) FROM units
UNION ALL
SELECT 'units', 'model_version', 'max_length', count(*) FILTER (WHERE length(model_version) > 30) FROM units
UNION ALL
SELECT 'units', 'status', 'max_length', count(*) FILTER (WHERE length(status) > 30) FROM units
UNION ALL
SELECT 'warranties', 'warranty_type', 'max_length', count(*) FILTER (WHERE length(warranty_type) > 40) FROM warranties
UNION ALL
SELECT 'consumables', 'item_name', 'max_length', count(*) FILTER (WHERE length(item_name) > 100) FROM consumables
UNION ALL
SELECT 'consumables', 'sku', 'max_length', count(*) FILTER (WHERE length(sku) > 50) FROM consumables
UNION ALL
SELECT 'proposals', 'status', 'max_length', count(*) FILTER (WHERE length(status) > 30) FROM proposals
UNION ALL
SELECT 'consumables', 'unit_price', 'numeric', count(*) FILTER (WHERE abs(round(unit_price, 2)) >= 100000000) FROM consumables
UNION ALL
SELECT 'consumable_orders', 'total_cost', 'numeric', count(*) FILTER (WHERE abs(round(total_cost, 2)) >= 100000000) FROM consumable_orders
UNION ALL
SELECT 'proposals', 'quoted_price', 'numeric', count(*) FILTER (WHERE abs(round(quoted_price, 2)) >= 10000000000) FROM proposals
UNION ALL
SELECT 'units', 'customer_id', 'foreign_key', count(*) FROM units x WHERE x.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers y WHERE y.customer_id = x.customer_id)
UNION ALL
SELECT 'warranties', 'unit_id', 'foreign_key', count(*) FROM warranties x WHERE x.unit_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM units y WHERE y.unit_id = x.unit_id)
UNION ALL
SELECT 'consumable_orders', 'unit_id', 'foreign_key', count(*) FROM consumable_orders x WHERE x.unit_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM units y WHERE y.unit_id = x.unit_id)
UNION ALL
SELECT 'consumable_orders', 'consumable_id', 'foreign_key', count(*) FROM consumable_orders x WHERE x.consumable_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM consumables y WHERE y.consumable_id = x.consumable_id)
UNION ALL
SELECT 'proposals', 'customer_id', 'foreign_key', count(*) FROM proposals x WHERE x.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers y WHERE y.customer_id = x.customer_id)
UNION ALL
SELECT 'customers', 'customer_id', 'unique', coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)
UNION ALL
SELECT 'units', 'unit_id', 'unique', coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM units WHERE unit_id IS NOT NULL GROUP BY unit_id HAVING count(*) > 1)
UNION ALL
SELECT 'units', 'serial_number', 'unique', coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM units WHERE serial_number IS NOT NULL GROUP BY serial_number HAVING count(*) > 1)
UNION ALL
SELECT 'warranties', 'warranty_id', 'unique', coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM warranties WHERE warranty_id IS NOT NULL GROUP BY warranty_id HAVING count(*) > 1)
UNION ALL
SELECT 'consumables', 'consumable_id', 'unique', coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM consumables WHERE consumable_id IS NOT NULL GROUP BY consumable_id HAVING count(*) > 1)
UNION ALL
SELECT 'consumable_orders', 'order_id', 'unique', coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM consumable_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1)
UNION ALL
SELECT 'proposals', 'proposal_id', 'unique', coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM proposals WHERE proposal_id IS NOT NULL GROUP BY proposal_id HAVING count(*) > 1)
