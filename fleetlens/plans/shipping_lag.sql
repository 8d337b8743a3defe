SELECT consumable_id,
    count(*) FILTER (WHERE order_date IS NOT NULL AND shipped_date IS NOT NULL) AS shipped_orders,
    avg(shipped_date - order_date) AS mean_lag_days,
    CAST(max(shipped_date - order_date) AS INTEGER) AS max_lag_days,
    count(*) FILTER (WHERE shipped_date IS NULL) AS unshipped_orders
FROM consumable_orders WHERE consumable_id IS NOT NULL GROUP BY consumable_id
