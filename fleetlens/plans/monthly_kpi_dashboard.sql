WITH months AS (
    SELECT DISTINCT date_trunc('month', day)::DATE AS month
    FROM (SELECT deployed_date AS day FROM units UNION ALL SELECT created_date FROM proposals UNION ALL SELECT order_date FROM consumable_orders)
    WHERE day IS NOT NULL
),
u AS (SELECT date_trunc('month', deployed_date)::DATE AS month, count(*) AS n FROM units GROUP BY 1),
p AS (SELECT date_trunc('month', created_date)::DATE AS month, count(*) AS n, sum(quoted_price) FILTER (WHERE status = 'Won') AS won FROM proposals GROUP BY 1),
o AS (SELECT date_trunc('month', order_date)::DATE AS month, count(*) AS n, sum(total_cost) AS spend FROM consumable_orders GROUP BY 1),
installed AS (
    SELECT m.month, count(deployed_date) AS n
    FROM months m LEFT JOIN units ON status = 'Deployed' AND deployed_date <= last_day(m.month) GROUP BY 1
)
SELECT m.month, coalesce(u.n, 0) AS new_deployments, installed.n AS installed_units, coalesce(p.n, 0) AS proposals,
    coalesce(p.won, 0) AS won_value, coalesce(o.n, 0) AS orders, coalesce(o.spend, 0) AS consumable_spend
FROM months m JOIN installed USING (month) LEFT JOIN u USING (month) LEFT JOIN p USING (month) LEFT JOIN o USING (month)
