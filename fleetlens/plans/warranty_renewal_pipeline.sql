WITH open_quotes AS (
    SELECT customer_id, count(*) AS n, sum(quoted_price) AS v
    FROM proposals
    WHERE status IN ('Negotiating', 'Sent', 'Draft') AND customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT w.warranty_id, u.serial_number, c.customer_id, c.company_name, w.end_date, w.warranty_type,
    CAST(w.end_date - DATE '2025-06-30' AS INTEGER) AS days_remaining,
    coalesce(q.n, 0) AS open_proposals, CAST(coalesce(q.v, 0) AS DECIMAL(22,2)) AS open_value
FROM warranties w
JOIN units u ON w.unit_id = u.unit_id
JOIN customers c ON u.customer_id = c.customer_id
LEFT JOIN open_quotes q ON q.customer_id = c.customer_id
WHERE w.end_date BETWEEN DATE '2025-06-30' AND DATE '2025-06-30' + INTERVAL 90 DAY
ORDER BY w.end_date, w.warranty_id
