WITH installed AS (
    SELECT unit_id, greatest(deployed_date, DATE '2024-07-01') AS since
    FROM units WHERE status = 'Deployed' AND deployed_date <= DATE '2025-06-30'
),
base AS (SELECT count(*) AS n, sum(DATE '2025-06-30' - since + 1) AS unit_days FROM installed),
used AS (
    SELECT consumable_id, sum(quantity) AS qty
    FROM consumable_orders JOIN installed USING (unit_id)
    WHERE order_date BETWEEN since AND DATE '2025-06-30' GROUP BY 1
),
demand AS (
    SELECT c.*, CASE WHEN n = 0 THEN 0.0 ELSE coalesce(qty, 0)::DOUBLE / unit_days * n * 365 / 12 END AS monthly
    FROM consumables c LEFT JOIN used USING (consumable_id), base
)
SELECT consumable_id, item_name, reorder_level, monthly AS expected_monthly_demand,
    CASE WHEN monthly > 0 THEN reorder_level / monthly END AS months_covered
FROM demand
