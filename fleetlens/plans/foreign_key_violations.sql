SELECT 'units' AS table_name, 'customer_id' AS column_name, x.unit_id AS row_id, x.customer_id AS missing_id FROM units x WHERE x.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers y WHERE y.customer_id = x.customer_id)
UNION ALL
SELECT 'warranties' AS table_name, 'unit_id' AS column_name, x.warranty_id AS row_id, x.unit_id AS missing_id FROM warranties x WHERE x.unit_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM units y WHERE y.unit_id = x.unit_id)
UNION ALL
SELECT 'consumable_orders' AS table_name, 'unit_id' AS column_name, x.order_id AS row_id, x.unit_id AS missing_id FROM consumable_orders x WHERE x.unit_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM units y WHERE y.unit_id = x.unit_id)
UNION ALL
SELECT 'consumable_orders' AS table_name, 'consumable_id' AS column_name, x.order_id AS row_id, x.consumable_id AS missing_id FROM consumable_orders x WHERE x.consumable_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM consumables y WHERE y.consumable_id = x.consumable_id)
UNION ALL
SELECT 'proposals' AS table_name, 'customer_id' AS column_name, x.proposal_id AS row_id, x.customer_id AS missing_id FROM proposals x WHERE x.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers y WHERE y.customer_id = x.customer_id)
