WITH industries AS (SELECT DISTINCT industry FROM customers),
placed AS (
    SELECT c.industry, count(DISTINCT u.unit_id) AS n
    FROM units u JOIN customers c ON u.customer_id = c.customer_id GROUP BY c.industry
),
won AS (
    SELECT c.industry, sum(p.quoted_price) AS total, avg(p.quoted_price) AS mean
    FROM proposals p JOIN customers c ON p.customer_id = c.customer_id
    WHERE p.status = 'Won' GROUP BY c.industry
)
SELECT i.industry, coalesce(pl.n, 0) AS units_deployed, CAST(w.total AS DECIMAL(22,2)) AS total_quoted,
    CAST(w.mean AS DOUBLE) AS avg_deal_size
FROM industries i
LEFT JOIN placed pl ON pl.industry IS NOT DISTINCT FROM i.industry
LEFT JOIN won w ON w.industry IS NOT DISTINCT FROM i.industry
ORDER BY total_quoted DESC NULLS LAST
