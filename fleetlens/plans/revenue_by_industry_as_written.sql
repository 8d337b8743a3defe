WITH industries AS (SELECT DISTINCT industry FROM customers),
placed AS (
    SELECT c.industry, count(DISTINCT u.unit_id) AS n
    FROM units u JOIN customers c ON u.customer_id = c.customer_id GROUP BY c.industry
),
unit_counts AS (SELECT customer_id, count(*) AS k FROM units WHERE customer_id IS NOT NULL GROUP BY customer_id),
won AS (
    SELECT c.industry,
        sum(p.quoted_price * greatest(coalesce(uc.k, 0), 1)) AS total,
        sum(CASE WHEN p.quoted_price IS NOT NULL THEN greatest(coalesce(uc.k, 0), 1) END) AS weight
    FROM proposals p JOIN customers c ON p.customer_id = c.customer_id
    LEFT JOIN unit_counts uc ON uc.customer_id = p.customer_id
    WHERE p.status = 'Won' GROUP BY c.industry
)
SELECT i.industry, coalesce(pl.n, 0) AS units_deployed, CAST(w.total AS DECIMAL(32,2)) AS total_quoted,
    CASE WHEN w.weight > 0 THEN CAST(w.total AS DOUBLE) / w.weight END AS avg_deal_size
FROM industries i
LEFT JOIN placed pl ON pl.industry IS NOT DISTINCT FROM i.industry
LEFT JOIN won w ON w.industry IS NOT DISTINCT FROM i.industry
ORDER BY total_quoted DESC NULLS LAST
