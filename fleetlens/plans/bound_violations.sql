SELECT 'customers' AS table_name, 'company_name' AS column_name, customer_id AS row_id FROM customers WHERE length(company_name) > 120
UNION ALL
SELECT 'customers' AS table_name, 'industry' AS column_name, customer_id AS row_id FROM customers WHERE length(industry) > 60
UNION ALL
SELECT 'customers' AS table_name, 'country' AS column_name, customer_id AS row_id FROM customers WHERE length(country) > 60
UNION ALL
SELECT 'customers' AS table_name, 'state' AS column_name, customer_id AS row_id FROM customers WHERE length(state) > 60
UNION ALL
SELECT 'customers' AS table_name, 'contact_name' AS column_name, customer_id AS row_id FROM customers WHERE length(contact_name) > 100
UNION ALL
SELECT 'customers' AS table_name, 'contact_email' AS column_name, customer_id AS row_id FROM customers WHERE length(contact_email) > 120
UNION ALL
SELECT 'units' AS table_name, 'serial_number' AS column_name, unit_id AS row_id FROM units WHERE length(serial_number) > 50
UNION ALL
SELECT 'units' AS table_name, 'model_version' AS column_name, unit_id AS row_id FROM units WHERE length(model_version) > 30
UNION ALL
SELECT 'units' AS table_name, 'status' AS column_name, unit_id AS row_id FROM units WHERE length(status) > 30
UNION ALL
SELECT 'warranties' AS table_name, 'warranty_type' AS column_name, warranty_id AS row_id FROM warranties WHERE length(warranty_type) > 40
UNION ALL
SELECT 'consumables' AS table_name, 'item_name' AS column_name, consumable_id AS row_id FROM consumables WHERE length(item_name) > 100
UNION ALL
SELECT 'consumables' AS table_name, 'sku' AS column_name, consumable_id AS row_id FROM consumables WHERE length(sku) > 50
UNION ALL
SELECT 'proposals' AS table_name, 'status' AS column_name, proposal_id AS row_id FROM proposals WHERE length(status) > 30
UNION ALL
SELECT 'consumables', 'unit_price', consumable_id FROM consumables WHERE abs(round(unit_price, 2)) >= 100000000
UNION ALL
SELECT 'consumable_orders', 'total_cost', order_id FROM consumable_orders WHERE abs(round(total_cost, 2)) >= 100000000
UNION ALL
SELECT 'proposals', 'quoted_price', proposal_id FROM proposals WHERE abs(round(quoted_price, 2)) >= 10000000000
