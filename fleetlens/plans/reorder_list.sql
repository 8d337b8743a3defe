SELECT consumable_id, item_name, sku, stock_qty, reorder_level, reorder_level - stock_qty AS units_to_order
FROM consumables WHERE stock_qty < reorder_level
ORDER BY units_to_order DESC, consumable_id
