WITH covered AS (
    SELECT DISTINCT unit_id FROM warranties
    WHERE start_date <= DATE '2025-06-30' AND end_date >= DATE '2025-06-30' AND unit_id IS NOT NULL
)
SELECT c.industry, count(*) AS deployed_units,
    count(*) FILTER (WHERE u.unit_id IN (SELECT unit_id FROM covered)) AS covered_units,
    count(*) FILTER (WHERE u.unit_id IN (SELECT unit_id FROM covered)) / count(*) AS coverage
FROM units u JOIN customers c ON u.customer_id = c.customer_id
WHERE u.status = 'Deployed'
GROUP BY c.industry
