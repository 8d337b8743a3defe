WITH industries AS (SELECT DISTINCT industry FROM customers WHERE industry IS NOT NULL),
agg AS (
    SELECT c.industry, count(*) AS deals, coalesce(sum(p.units_quoted), 0) AS units_quoted,
        coalesce(sum(p.quoted_price), 0) AS total_value,
        coalesce(sum(CASE WHEN p.status = 'Won' THEN p.quoted_price END), 0) AS won_value
    FROM proposals p JOIN customers c ON p.customer_id = c.customer_id
    WHERE c.industry IS NOT NULL
    GROUP BY c.industry
)
SELECT i.industry, coalesce(a.deals, 0) AS deals, coalesce(a.units_quoted, 0) AS units_quoted,
    CAST(coalesce(a.total_value, 0) AS DECIMAL(22,2)) AS total_value,
    CAST(coalesce(a.won_value, 0) AS DECIMAL(22,2)) AS won_value,
    CASE WHEN coalesce(a.total_value, 0) > 0 THEN CAST(a.won_value AS DOUBLE) / CAST(a.total_value AS DOUBLE) ELSE 0.0 END AS win_rate
FROM industries i LEFT JOIN agg a ON a.industry = i.industry
